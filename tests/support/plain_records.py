"""Plain Python reference implementations for notes, activity facts, features and the versioned store."""

from base64 import b64decode
from collections import Counter
from datetime import timedelta

from tests.support import plain_flatten, plain_routing
from tests.support.plain_json import (
    get_path,
    bare_id,
    code,
    read_current_resources,
    group_by,
    instant,
    items,
    parse,
    text,
)
from tests.support.tables import read_rows


def flatten_notes(folder):
    for (resource_type, note_id), note in read_current_resources(folder).items():
        if resource_type == "DocumentReference":
            try:
                note_text = b64decode(
                    text(note, "content", 0, "attachment", "data"), validate=True
                ).decode()
            except (TypeError, ValueError):
                note_text = None
            context_encounter_id = bare_id(note, "context", "encounter", 0)
            yield {
                "note_id": note_id,
                "patient_id": bare_id(note, "subject"),
                "encounter_id": (
                    bare_id(note, "encounter")
                    if context_encounter_id is None
                    else context_encounter_id
                ),
                "created_at": instant(note, "date"),
                "status": text(note, "status"),
                "content_type": text(note, "content", 0, "attachment", "contentType"),
                "note_text": note_text,
                "text_chars": None if note_text is None else len(note_text),
            }


def care_activity_facts(folder):
    store, facts = read_current_resources(folder), []
    for (resource_type, resource_id), resource in store.items():
        key_values = (
            resource_id,
            0,
            bare_id(resource, "subject"),
            bare_id(resource, "encounter"),
        )
        if resource_type == "ServiceRequest":
            facts.append(
                (
                    "fact_orders",
                    *key_values,
                    instant(resource, "authoredOn"),
                    code(resource, "code"),
                    None,
                )
            )
        elif resource_type == "MedicationAdministration":
            medication_code = code(resource, "medicationCodeableConcept")
            if medication_code is None:
                medication_code = code(
                    store.get(("Medication", bare_id(resource, "medicationReference"))),
                    "code",
                )
            administered_at = instant(resource, "effectiveDateTime") or instant(
                resource, "effectivePeriod", "start"
            )
            facts.append(
                ("fact_med_admin", *key_values, administered_at, medication_code, None)
            )
    common_columns = ("component_no", "patient_id", "encounter_id")
    for row in plain_flatten.flatten_observations(folder):
        if row["code"] in ("8867-4", "8480-6", "8462-4", "59408-5"):
            source_columns = (
                "observation_id",
                *common_columns,
                "observed_at",
                "code",
                "value_num",
            )
            facts.append(("fact_vitals", *map(row.get, source_columns)))

    encounters = {
        encounter["encounter_id"]: encounter
        for encounter in plain_flatten.flatten_encounters(folder)
    }
    org_names = {
        row["organization_id"]: row["org_name"]
        for row in read_rows(folder, "organizations")
    }
    for values in facts:
        fact = dict(
            zip(
                (
                    "fact_name",
                    "resource_id",
                    *common_columns,
                    "occurred_at",
                    "code",
                    "value_num",
                ),
                values,
            )
        )
        encounter = encounters.get(fact["encounter_id"], {})
        fact |= {
            name: encounter.get(name)
            for name in ("encounter_class", "clinician_id", "organization_id")
        }
        fact["fact_date"] = fact["occurred_at"] and fact["occurred_at"].date()
        yield fact | {"org_name": org_names.get(fact["organization_id"])}


def staging_to_features(folder):
    patients = {
        row["patient_id"]: row for row in plain_flatten.flatten_patients(folder)
    }
    observations = group_by(
        plain_flatten.flatten_observations(folder),
        lambda row: (row["patient_id"], row["category"]),
    )
    entries = group_by(
        plain_flatten.flatten_interval_entries(folder),
        lambda row: (row["patient_id"], row["resource_type"]),
    )
    ed_starts = {
        (encounter["patient_id"], encounter["start_ts"])
        for encounter in plain_flatten.flatten_encounters(folder)
        if "emergency"
        in f"{encounter['encounter_class']} {encounter['description']}".lower()
    }

    def count_in_lookback(rows, ts_column, window_end, days):
        return sum(
            window_end - timedelta(days) <= row[ts_column] <= window_end
            for row in rows or ()
            if row[ts_column]
        )

    for patient_id, ed_start in ed_starts:
        if patient_id is not None and ed_start:
            yield {
                "patient_id": patient_id,
                "ed_start": ed_start,
                "labs_last_7d": count_in_lookback(
                    observations.get((patient_id, "laboratory")),
                    "observed_at",
                    ed_start,
                    7,
                ),
                "procedures_last_30d": count_in_lookback(
                    entries.get((patient_id, "Procedure")), "start_ts", ed_start, 30
                ),
                **{
                    name: patients.get(patient_id, {}).get(name)
                    for name in ("gender", "birth_date")
                },
            }


def expected_versions(files):
    """Yield the version rows expected from loading bundle files, with references in `resource` resolved."""

    def resolve_references(value, refs_by_url):
        if isinstance(value, list):
            return [resolve_references(child, refs_by_url) for child in value]
        if not isinstance(value, dict):
            return value
        overrides = (
            {"reference": refs_by_url[value["reference"]]}
            if text(value, "reference") in refs_by_url
            else {}
        )
        return {
            key: resolve_references(child, refs_by_url) for key, child in value.items()
        } | overrides

    version_counts = Counter()
    for file in sorted(files, key=lambda file: (file["run_id"], file["file_path"])):
        bundle = (
            parse(file["file_text"]) if file["file_name"].endswith(".json") else None
        )
        if text(bundle, "resourceType") != "Bundle" or text(bundle, "type") not in (
            "transaction",
            "batch",
        ):
            continue
        entries = [
            (entry_no, text(entry, "fullUrl"), key, get_path(entry, "resource"))
            for entry_no, entry in enumerate(items(bundle, "entry"), 1)
            if None
            not in (
                key := (
                    text(entry, "resource", "resourceType"),
                    text(entry, "resource", "id"),
                )
            )
        ]
        refs_by_url = {
            url: "/".join(key)
            for _, url, key, _ in reversed(entries)
            if url is not None
        }
        for entry_no, _, key, resource in entries:
            version_counts[key] += 1
            action = "CreateResource" if version_counts[key] == 1 else "UpdateResource"
            resource = resolve_references(resource, refs_by_url)
            topic = plain_routing._resolve_topic(resource, action)
            yield dict(
                zip(("resource_type", "resource_id"), key),
                file_path=file["file_path"],
                entry_no=entry_no,
                version_no=version_counts[key],
                action=action,
                patient_ref=plain_routing._get_patient_ref(resource),
                topic=topic,
                event_id=topic
                and plain_routing._build_event(resource, topic)["event_id"],
                resource=resource,
            )


JOBS = (flatten_notes, care_activity_facts, staging_to_features)
