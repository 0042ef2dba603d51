import json
import re
from pathlib import Path
from random import Random

import pytest

from chartloom import Extract, TableStore
from chartloom.events.jobs import route_resources
from chartloom.flatten.jobs import flatten_medications, flatten_patients
from chartloom.ingest import bundles, cities, jobs
from chartloom.operators import newest
from tests.support import plain_flatten, plain_ingest, plain_routing
from tests.support.plain_json import group_by
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_rows,
    read_output_table,
    write_extract,
)
from tests.support.task_log import logged_tasks


def write_landing_files(folder: Path, contents: dict[str, bytes]) -> str:
    for file_path, content in contents.items():
        (folder / file_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / file_path).write_bytes(content)
    return str(folder)


def write_landing_bundles(folder: Path, files: list[dict]) -> str:
    return write_landing_files(
        folder,
        {file["file_path"]: (file["file_text"] or "").encode() for file in files},
    )


def test_converts_bundles_to_patched_ndjson_in_entry_order(
    splitting_spark, awkward_dir, tmp_path, out
):
    files = read_rows(awkward_dir, "bundle_files")
    line_metadata = collect_rows(
        jobs.bundles_to_ndjson(
            splitting_spark, write_landing_bundles(tmp_path / "in", files), out
        )
    )
    store = TableStore(splitting_spark, out)
    converted_df = bundles.read_converted_lines(
        store, sorted({file["run_id"] for file in files})
    )
    lines = collect_rows(
        converted_df.selectExpr(
            "file_path", "bundle_no", "line_no", "string(line_bytes) AS resource"
        )
    )

    pattern = re.compile('"postalCode":"(V5[1-9][A-Z][1-9])"')
    postal_codes = {
        line["file_path"]: match[1]
        for line in lines
        if (match := pattern.search(line["resource"]))
    }
    assert len(set(postal_codes.values())) > 50
    assert_same_rows(lines, plain_ingest.converted_bundles(files, postal_codes))
    assert len(line_metadata) == len(lines)
    assert {line["city"] for line in line_metadata} >= set(cities.CITY_SHARES)

    processed_files = read_output_table(
        splitting_spark, out, "skipped_files"
    ) + read_output_table(splitting_spark, out, "bundle_index")
    assert sorted(row["file_path"] for row in processed_files) == sorted(
        file["file_path"] for file in files
    )


def test_skipped_files_are_reported_with_a_reason(spark, tmp_path, out):
    # The malformed files are synthetic test data.
    cases = {
        "r/empty.json": (b"", "empty"),
        "r/cut.json": (b'{"entry": [', "not JSON"),
        "r/latin.json": (b'{"a": "\xe9"}', "not JSON"),
        "r/list.json": (b"[]", "not a JSON object"),
        "r/hospitalList.json": (b"{}", "not a patient bundle"),
    }
    landing_dir = write_landing_files(
        tmp_path / "in", {path: content for path, (content, _) in cases.items()}
    )
    assert jobs.bundles_to_ndjson(spark, landing_dir, out).isEmpty()
    skipped = {
        row["file_path"]: row["skip_reason"]
        for row in read_output_table(spark, out, "skipped_files")
    }
    assert skipped == {path: reason for path, (_, reason) in cases.items()}


def test_landing_files_are_staged_exactly_once(spark, awkward_dir, tmp_path, out):
    lines = sorted(
        read_rows(awkward_dir, "ndjson_lines"), key=lambda line: line["line_no"]
    )
    for run_lines in [*group_by(lines, lambda line: line["run_id"]).values(), []]:
        lines_by_file = group_by(run_lines, lambda line: line["file_path"])
        contents = {
            path: b"\n".join(line["line_bytes"] or b"" for line in file_lines)
            for path, file_lines in lines_by_file.items()
        }
        report_df = jobs.stage_ndjson_files(
            spark, write_landing_files(tmp_path / "in", contents), out
        )
    assert_same_rows(report_df, plain_ingest.build_staging_report(lines))


def test_ingest_accounts_for_all_files_and_lines_regardless_of_path(spark, tmp_path):
    def build_patient_json(patient_id: str) -> bytes:
        return json.dumps({"resourceType": "Patient", "id": patient_id}).encode()

    first_batch = {
        path: build_patient_json(path)
        for path in (
            "r1/fhir/Patient.ndjson",
            "r1/_a.json",
            "r1/fhir/c.json",
            "loose.json",
        )
    }
    second_batch = {
        path: build_patient_json(path)
        for path in ("r2/fhir/Patient.ndjson", "r2/_x.ndjson", "_r3/.d/.e.json")
    }
    second_batch["marked.ndjson"] = "\N{BYTE ORDER MARK}{}\n{}".encode()
    for contents in (first_batch, second_batch):
        report_df = jobs.stage_ndjson_files(
            spark,
            write_landing_files(tmp_path / "in", contents),
            str(tmp_path / "staged"),
        )
        converted_df = jobs.bundles_to_ndjson(
            spark, str(tmp_path / "in"), str(tmp_path / "converted")
        )
    ndjson_paths = ["r1/fhir/Patient.ndjson", "r2/_x.ndjson", "r2/fhir/Patient.ndjson"]
    assert sorted(report_df.collect()) == [
        ("marked.ndjson", 1, 1, 0),
        *((path, 1, 0, 1) for path in ndjson_paths),
    ]
    bundle_numbers = {row.resource_id: row.bundle_no for row in converted_df.collect()}
    assert bundle_numbers == {"r1/_a.json": 1, "r1/fhir/c.json": 2, "_r3/.d/.e.json": 1}
    skipped = [
        row["file_path"]
        for row in read_output_table(
            spark, str(tmp_path / "converted"), "skipped_files"
        )
    ]
    assert sorted(skipped) == ["loose.json", "marked.ndjson", *ndjson_paths]


def write_lines_across_files(spark, folder: Path, lines: list[dict]) -> str:
    for file_index in range(n_files := spark.sparkContext.defaultParallelism):
        append_rows(folder, ndjson_lines=lines[file_index::n_files])
    return str(folder)


def test_deduplication_by_row_position_keeps_latest_versions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_dir = write_lines_across_files(
        spark, tmp_path, read_rows(awkward_dir, "ndjson_lines")
    )
    assert "row_no" in Extract(spark, input_dir).located_lines().columns
    assert_same_rows(
        flatten_medications(spark, input_dir),
        plain_flatten.flatten_medications(awkward_dir),
    )
    monkeypatch.setattr(newest, "MASKS_AT_ONCE", 9)
    assert_same_rows(
        route_resources(spark, input_dir), plain_routing.route_resources(awkward_dir)
    )


def test_deduplication_shuffles_only_tied_lines(spark, tmp_path):
    def build_line(key: int, year: int, patient_ref: str) -> dict:
        resource = {
            "resourceType": "Procedure",
            "id": str(key),
            "subject": {"reference": patient_ref},
        }
        padded = resource | {
            "meta": {"generated": f"{year}-01-01T00:00:00Z"},
            "x": Random(key).randbytes(20_000).hex(),
        }
        return {"file_path": "a.ndjson", "line_bytes": json.dumps(padded).encode()}

    lines = [
        build_line(key, year, str(year))
        for key in range(100)
        for year in (2020, 2021, 2021)
    ] + [build_line(7, 2021, "z")]
    input_dir = write_lines_across_files(spark, tmp_path / "in", lines)
    with logged_tasks(spark, tmp_path / "log") as log:
        patient_refs = dict(
            route_resources(spark, input_dir)
            .select("resource_id", "patient_ref")
            .collect()
        )
    assert patient_refs == {str(key): "z" if key == 7 else "2021" for key in range(100)}
    # Of the 301 lines, only the three tied versions are shuffled, in both raw and parsed form.
    assert log.shuffled_bytes < 7 * len(lines[0]["line_bytes"])


def test_resource_with_very_large_values_is_valid_and_routed(spark, tmp_path):
    note = json.dumps(
        {
            "resourceType": "DocumentReference",
            "id": "huge",
            "text": "x" * 25_000_000,
            "n": 10**1500,
        }
    )
    input_dir = write_extract(
        tmp_path, ndjson_lines=[{"file_path": "a.ndjson", "line_bytes": note.encode()}]
    )
    assert jobs.validate_ndjson_files(spark, input_dir).first().valid
    assert route_resources(spark, input_dir).first().topic_plain == "notes.created"


def test_resource_with_very_long_key_is_valid_and_flattened(spark, tmp_path):
    patient = json.dumps({"resourceType": "Patient", "k" * 60_000: 1, "id": "p"})
    input_dir = write_extract(
        tmp_path,
        ndjson_lines=[{"file_path": "a.ndjson", "line_bytes": patient.encode()}],
    )
    assert jobs.validate_ndjson_files(spark, input_dir).first().valid
    assert flatten_patients(spark, input_dir).first().patient_id == "p"


def test_staging_rescans_only_unfinished_runs(spark, tmp_path, out):
    first_batch = {
        "done/a/1.ndjson": b"1",
        "done/_FINISHED": b"",
        "open/1.ndjson": b"1",
        "open/_SUCCESS": b"",
    }
    jobs.stage_ndjson_files(
        spark, write_landing_files(tmp_path / "in", first_batch), out
    )
    second_batch = {
        "done/a/2.ndjson": b"2",
        "open/2.ndjson": b"2",
        "open/_FINISHED": b"",
    }
    report_df = jobs.stage_ndjson_files(
        spark, write_landing_files(tmp_path / "in", second_batch), out
    )
    assert sorted(row.file_path for row in report_df.collect()) == [
        "done/a/1.ndjson",
        "open/1.ndjson",
        "open/2.ndjson",
    ]
    assert sorted(
        row["file_path"] for row in read_output_table(spark, out, "finished_folders")
    ) == ["done", "open"]


def test_json_over_nesting_limit_is_valid_but_raises_on_routing(spark, tmp_path):
    deeply_nested = (
        b'{"resourceType": "Procedure", "id": "deep", "a": '
        + b"[" * 5000
        + b"]" * 5000
        + b"}"
    )
    # The malformed lines are synthetic test data.
    contents = {
        "good": deeply_nested,
        "cut": deeply_nested[:-2] + b"}",
        "keyed": deeply_nested + b',"b":1',
        "listed": deeply_nested + b",1",
    }
    lines = [
        {"file_path": f"{name}.ndjson", "line_no": 1, "line_bytes": line}
        for name, line in contents.items()
    ]
    validation_df = jobs.validate_ndjson_files(
        spark, write_extract(tmp_path / "all", ndjson_lines=lines)
    )
    assert [row.file_path for row in validation_df.collect() if row.valid] == [
        "good.ndjson"
    ]
    assert route_resources(
        spark, write_extract(tmp_path / "bad", ndjson_lines=lines[1:])
    ).isEmpty()
    with pytest.raises(Exception, match="nested over 1000 levels"):
        route_resources(spark, str(tmp_path / "all")).collect()


def test_strict_validation_reports_errors_and_fails_the_job(spark, tmp_path, out):
    # The malformed lines are synthetic test data.
    contents = [
        b"{}",
        b" ",
        b"\xff" * 300,
        b'{"a":1} x\r',
        "é".encode() * 150,
        b"\xe9\r",
    ]
    lines = [
        {"file_path": "r/a.ndjson", "line_no": line_no, "line_bytes": line}
        for line_no, line in enumerate(contents, 1)
    ]
    with pytest.raises(ValueError, match="invalid lines"):
        jobs.validate_ndjson_files(
            spark, write_extract(tmp_path / "in", ndjson_lines=lines), out, strict=True
        )
    assert sorted(
        (row["line_no"], row["problem"], row["sample"])
        for row in read_output_table(spark, out, "errors")
    ) == [
        (3, "not valid UTF-8", b"\xff" * 200),
        (4, "text after the JSON value", b'{"a":1} x'),
        (5, "malformed JSON", "é".encode() * 100),
        (6, "not valid UTF-8", b"\xe9"),
    ]


def test_extracted_resources_are_partitioned_by_type(spark, awkward_dir, out):
    extracted_df = jobs.extract_mixed_resources(spark, awkward_dir, out)
    output_rows = read_output_table(spark, out, "resources")
    assert_same_rows(
        extracted_df.select("resource"),
        [{"resource": row["value"]} for row in output_rows],
    )
    assert all(
        json.loads(row["value"])["resourceType"] == row["resource_type"]
        for row in output_rows
        if row["resource_type"] != "other"
    )


def test_each_reported_load_error_has_a_reason(spark, awkward_dir, out):
    jobs.bundle_load_report(spark, awkward_dir, out)
    errors = [
        error
        for summary in read_output_table(spark, out, "summaries")
        for error in summary["errors"] or ()
    ]
    assert errors and all(error["reason"] for error in errors)


def test_quotas_round_half_up_and_must_total_100(spark):
    files_df = create_dataframe(
        spark,
        "file_path string, run_id string, file_name string",
        [(f"r/{n}.json", "r", f"{n}.json") for n in range(10)],
    )
    assert (
        "".join(
            row.city[0]
            for row in cities.assign_quotas(files_df).orderBy("file_path").collect()
        )
        == "SSSSSNNNCC"
    )
    with pytest.raises(ValueError, match="total 100"):
        cities.assign_quotas(files_df, {"Here": 60, "There": 30})
