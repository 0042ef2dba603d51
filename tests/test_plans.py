"""Tests for pipelines that transform files or staged resources into topics, record tables and extracts."""

import json
from base64 import b64encode
from datetime import date
from pathlib import Path
from chartloom.billing.jobs import payer_provider_extract
from chartloom.cohorts.jobs import record_summary
from chartloom.flatten.jobs import flatten_notes
from chartloom.warehouse.jobs import care_activity_facts, export_csv_tables
from tests.support.tables import read_output_table, parse_utc, write_extract


def stage_resources(input_dir: Path, *resources: dict) -> str:
    lines = [
        {"file_path": "r/a.ndjson", "line_bytes": json.dumps(resource).encode()}
        for resource in resources
    ]
    return write_extract(
        input_dir,
        ndjson_lines=lines,
        organizations=[{"organization_id": "o", "org_name": "General"}],
    )


def make_resource(kind: str, resource_id: str, **fields) -> dict:
    return {
        "resourceType": kind,
        "id": resource_id,
        "subject": {"reference": "Patient/p"},
        **fields,
    }


def make_codeable_concept(code: str) -> dict:
    return {"coding": [{"code": code}]}


def test_flatten_notes_decodes_utf8_and_returns_null_for_invalid_bytes(spark, tmp_path):
    def make_note(note_id: str, content: bytes, **fields) -> dict:
        attachment = {"data": b64encode(content).decode()}
        return make_resource(
            "DocumentReference", note_id, content=[{"attachment": attachment}], **fields
        )

    # The invalid UTF-8 bytes are synthetic test data.
    encounter_refs = {
        "encounter": {"reference": "b"},
        "context": {"encounter": [{"reference": "a"}]},
    }
    input_dir = stage_resources(
        tmp_path,
        make_note("1", " Ünï\r\n😀 ".encode(), **encounter_refs),
        make_note("2", b""),
        make_note("3", b"\xff"),
    )
    notes_df = (
        flatten_notes(spark, input_dir)
        .orderBy("note_id")
        .select("encounter_id", "note_text", "text_chars")
    )
    assert notes_df.collect() == [
        ("a", " Ünï\r\n😀 ", 8),
        (None, "", 0),
        (None, None, None),
    ]


def test_dimensions_contain_distinct_values_referenced_by_facts(spark, tmp_path, out):
    encounter_ref = {"encounter": {"reference": "Encounter/e"}}
    attending = {"individual": {"reference": "c"}}
    input_dir = stage_resources(
        tmp_path / "in",
        make_resource(
            "Encounter",
            "e",
            serviceProvider={"reference": "o"},
            participant=[attending],
        ),
        make_resource("Encounter", "unused", serviceProvider={"reference": "other"}),
        make_resource(
            "ServiceRequest",
            "1",
            authoredOn="2025-03-01T23:00:00-02:00",
            **encounter_ref,
        ),
        make_resource("ServiceRequest", "undated"),
        make_resource(
            "MedicationAdministration",
            "1",
            effectivePeriod={"start": "2025-03-02T09:00:00Z"},
            **encounter_ref,
        ),
    )
    for _ in range(2):
        facts_df = (
            care_activity_facts(spark, input_dir, out)
            .orderBy("resource_id")
            .select("fact_date", "org_name")
        )
    assert facts_df.collect() == [(date(2025, 3, 2), "General")] * 2 + [(None, None)]
    table_names = ("dim_date", "dim_provider", "dim_facility")
    dimension_rows = [
        [*row.values()][:2]
        for name in table_names
        for row in read_output_table(spark, out, name)
    ]
    assert dimension_rows == [[date(2025, 3, 2), 2025], ["c"], ["o", "General"]]


def test_provider_files_and_claim_lines_use_consistent_identifiers(
    splitting_spark, tmp_path, out
):
    providers = [
        ("o1", "ann"),
        ("o1", "ann"),
        ("o2", "ann"),
        ("o1", None),
        ("unknown", "bob"),
        ("o3", "without lines"),
    ]
    common_fields = {
        "patient_id": "p",
        "start_ts": parse_utc("2025-01-01"),
        "code": "X",
    }
    input_dir = write_extract(
        tmp_path / "in",
        organizations=[
            dict(organization_id=f"o{n}", org_name=f' St. "{n}",\r\nEast\t', city=",")
            for n in range(1, 5)
        ],
        encounters=[
            dict(
                common_fields,
                encounter_id=str(n),
                organization_id=organization_id,
                clinician_id=clinician_id,
            )
            for n, (organization_id, clinician_id) in enumerate(providers)
        ],
        clinical_entries=[
            dict(common_fields, entry_id=n, kind="procedure", encounter_id=str(n))
            for n in range(5)
        ],
    )
    rows = (
        payer_provider_extract(splitting_spark, input_dir, out)
        .orderBy("file_name", "organization_id")
        .collect()
    )
    assert [(*row[:3], *row[5:]) for row in rows] == [
        *(
            ("Organizations", f"o{n}", None, f'St. "{n}"  East', None, None, None)
            for n in (1, 2, 3)
        ),
        *(
            ("PractitionerRoles", f"o{n}", "ann", None, None, None, "provider")
            for n in (1, 2)
        ),
    ]
    claim_lines = read_output_table(splitting_spark, out, "claim_lines")
    ids_by_entry = {
        line["entry_id"]: (line["organization_no"], line["clinician_no"])
        for line in claim_lines
    }
    assert [ids_by_entry[0], ids_by_entry[2]] == [
        row[3:5] for row in rows[3:]
    ] and ids_by_entry[3] == (rows[0].organization_no, None)
    provider_ids = {
        provider_id
        for pair in ids_by_entry.values()
        for provider_id in pair
        if provider_id
    }
    assert len(provider_ids) == 5 and all(
        len(provider_id) == 12 and provider_id.isdigit() for provider_id in provider_ids
    )
    header = (
        next(Path(out).glob("PractitionerRoles/*/*.csv")).read_text().splitlines()[0]
    )
    assert header == "Practitioner NPI,Name,Organization NPI,Code,Specialty"
