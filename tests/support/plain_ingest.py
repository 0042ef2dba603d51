"""Pure-Python reference implementations of the ingest jobs."""

import json
from datetime import timedelta

from tests.support.plain_json import (
    NOT_JSON,
    MIN_TIMESTAMP,
    get_path,
    group_by,
    instant,
    is_loadable,
    items,
    parse,
    text,
    unwrap,
    versions,
)
from tests.support.tables import NOW, read_rows


def _flatten_patient(resource: dict) -> dict:
    return {
        "patient_id": text(resource, "id"),
        "gender": text(resource, "gender"),
        "birth_date": text(resource, "birthDate"),
        "family_name": text(resource, "name", 0, "family"),
        "city": text(resource, "address", 0, "city"),
        "generated_ts": instant(resource, "meta", "generated"),
    }


def _get_latest_patients(lines):
    patients = [
        (resource, line)
        for resource, line in versions(lines)
        if resource["resourceType"] == "Patient"
    ]
    return {
        text(resource, "id"): (resource, line) for resource, line in patients
    }.values()


def _drop_blank_lines(lines):
    return [line for line in lines if (line["line_bytes"] or b"").strip()]


def materialize_patients(folder):
    for resource, line in _get_latest_patients(read_rows(folder, "ndjson_lines")):
        yield _flatten_patient(resource) | {
            "raw": line["line_bytes"].decode(),
            "ingestion_ts": NOW,
        }


def upsert_patients_by_run(folder):
    table = {}
    lines_by_run = group_by(
        read_rows(folder, "ndjson_lines"), lambda line: line["run_id"]
    )
    for run_no, run_id in enumerate(sorted(lines_by_run), 1):
        for resource, _ in _get_latest_patients(lines_by_run[run_id]):
            row = _flatten_patient(resource) | {
                "run_id": run_id,
                "ingestion_ts": NOW + timedelta(hours=run_no),
            }
            table[run_no if row["patient_id"] is None else row["patient_id"]] = row
    return table.values()


def latest_patients(folder):
    rows = sorted(
        upsert_patients_by_run(folder),
        key=lambda row: (
            NOW - row["ingestion_ts"],
            row["patient_id"] is None,
            row["patient_id"],
        ),
    )
    for position, row in enumerate(rows[:5], 1):
        yield {"position": position} | {
            name: row[name] for name in ("patient_id", "generated_ts", "ingestion_ts")
        }


def validate_ndjson_files(folder):
    for path, lines in group_by(
        read_rows(folder, "ndjson_lines"), lambda line: line["file_path"]
    ).items():
        bad_lines = sorted(
            (line["line_no"], line["line_bytes"])
            for line in _drop_blank_lines(lines)
            if parse(line["line_bytes"]) is NOT_JSON
        )
        yield {
            "file_path": path,
            "checked_lines": len(_drop_blank_lines(lines)),
            "bad_lines": len(bad_lines),
            "valid": not bad_lines,
            "first_bad_lines": ",".join(str(line_no) for line_no, _ in bad_lines[:5])
            or None,
            "first_sample": (
                bad_lines[0][1].rstrip(b"\r\n")[:200].hex() if bad_lines else None
            ),
        }


def extract_mixed_resources(folder):
    for line in read_rows(folder, "ndjson_lines"):
        document = parse(line["line_bytes"])
        root_resource = (
            document
            if isinstance(document, dict) and document.keys() & {"resourceType", "id"}
            else None
        )
        for entry_no, resource in enumerate(
            [
                root_resource,
                *(get_path(entry, "resource") for entry in items(document, "entry")),
            ]
        ):
            if resource is not None:
                yield {
                    "file_path": line["file_path"],
                    "line_no": line["line_no"],
                    "entry_no": entry_no,
                    "resource_type": text(resource, "resourceType"),
                    "resource_id": text(resource, "id"),
                    "resource": json.dumps(resource),
                }


def bundle_load_report(folder):
    for run_id, files in group_by(
        read_rows(folder, "bundle_files"), lambda file: file["run_id"]
    ).items():
        requested = sorted(
            (file for file in files if file["file_name"].endswith(".json")),
            key=lambda file: file["file_path"],
        )
        failed = [
            file["file_name"]
            for file in requested
            if parse(file["file_text"]) is NOT_JSON
        ]
        resource_keys = set()
        for document in (parse(file["file_text"]) for file in requested):
            is_bundle = isinstance(get_path(document, "entry"), list)
            for resource in (
                [get_path(entry, "resource") for entry in document["entry"]]
                if is_bundle
                else [document]
            ):
                resource_keys.add(
                    (text(resource, "resourceType"), text(resource, "id"))
                )
        yield {
            "run_id": run_id,
            "requested": len(requested),
            "loaded": len(requested) - len(failed),
            "failed": len(failed),
            "first_errors": "|".join(failed[:20]) or None,
        } | {
            f"{target_type.lower()}s": sum(
                resource_type == target_type and resource_id is not None
                for resource_type, resource_id in resource_keys
            )
            for target_type in ("Patient", "Organization", "Practitioner")
        }


def build_staging_report(lines):
    for path, file_lines in group_by(
        _drop_blank_lines(filter(is_loadable, lines)), lambda line: line["file_path"]
    ).items():
        documents = [parse(line["line_bytes"]) for line in file_lines]
        yield {
            "file_path": path,
            "staged_lines": sum(document is not NOT_JSON for document in documents),
            "quarantined_lines": sum(document is NOT_JSON for document in documents),
            "patient_lines": sum(
                text(unwrap(document), "resourceType") == "Patient"
                for document in documents
            ),
        }


def converted_bundles(files, postal_codes):
    """Yield rows of file_path, bundle_no, line_no and the patched resource, using each bundle's postal code."""
    for run_files in group_by(files, lambda file: file["run_id"]).values():
        parsed_bundles = [
            (file["file_path"], document)
            for file in sorted(run_files, key=lambda file: file["file_path"])
            if file["file_name"].endswith(".json")
            and not file["file_name"].startswith(("practitioner", "hospital"))
            and isinstance(document := parse(file["file_text"]), dict)
        ]
        for index, (path, document) in enumerate(parsed_bundles):
            city = (
                "Surrey"
                if index % 100 < 50
                else "New Westminster" if index % 100 < 75 else "Coquitlam"
            )
            address_overrides = {
                "city": city,
                "state": "British Columbia",
                "country": "CA",
                "postalCode": postal_codes.get(path),
            }
            resources = [document]
            if isinstance(document.get("entry"), list):
                resources = [
                    _patch_resource(entry["resource"], address_overrides)
                    for entry in document["entry"]
                    if isinstance(get_path(entry, "resource"), dict)
                ]
            for line_no, resource in enumerate(resources, 1):
                yield {
                    "file_path": path,
                    "bundle_no": index + 1,
                    "line_no": line_no,
                    "resource": json.dumps(resource),
                }


def _patch_resource(resource: dict, address_overrides: dict) -> dict:
    if isinstance(resource.setdefault("meta", {}), dict):
        resource["meta"].setdefault("generated", "2026-01-01T00:00:00Z")
    for address in items(resource, "address") or [resource.get("address")]:
        if isinstance(address, dict):
            address.update(address_overrides)
    return resource


def extract_bundle_patients(files):
    staged_patients = [
        _flatten_patient(resource)
        | {"file_path": line["file_path"], "line_no": line["line_no"]}
        for line in converted_bundles(files, {})
        if text(resource := unwrap(parse(line["resource"])), "resourceType")
        == "Patient"
    ]
    for rows in group_by(staged_patients, lambda row: row["patient_id"]).values():
        latest_row = max(
            rows,
            key=lambda row: (
                row["generated_ts"] or MIN_TIMESTAMP,
                row["file_path"],
                row.pop("line_no"),
            ),
        )
        yield latest_row | {"versions": len(rows)}


JOBS = (
    materialize_patients,
    upsert_patients_by_run,
    latest_patients,
    validate_ndjson_files,
    extract_mixed_resources,
    bundle_load_report,
)
