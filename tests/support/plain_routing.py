"""Plain Python reference implementations of the routing jobs."""

import base64
import hashlib
import json
from datetime import UTC, datetime

from tests.support.plain_json import (
    NOT_JSON,
    get_path,
    current,
    read_current_resources,
    first,
    instant,
    items,
    parse,
    text,
)
from tests.support.tables import read_rows

PUBLISHED_AT = "2026-01-01T00:00:00+00:00"

# LOINC codes for remotely monitored vital signs.
_VITALS = {
    "59408-5",
    "8867-4",
    "9279-1",
    "8310-5",
    "8480-6",
    "8462-4",
    "8302-2",
    "29463-7",
    "39156-5",
}

# Resource type -> (fixed topic or None, timestamp fields in priority order).
_TYPES = {
    "Observation": (None, "effectiveDateTime issued"),
    "ServiceRequest": ("orders.created", "authoredOn"),
    "MedicationRequest": ("meds.ordered", "authoredOn"),
    "MedicationAdministration": (
        "meds.administered",
        "effectiveDateTime effectivePeriod.start",
    ),
    "Procedure": ("procedures.performed", "performedDateTime performedPeriod.start"),
    "DocumentReference": ("notes.created", "date"),
    "Appointment": (None, "start"),
    "Encounter": (None, "period.start"),
}

# Encounter (class, status) -> (default topic, topic for UpdateResource actions).
_ENCOUNTER_TOPICS = {
    ("emer", "arrived"): ("ed.triage", "ed.triage"),
    ("imp", "arrived"): ("adt.admit", "adt.transfer"),
    ("imp", "in-progress"): ("adt.admit", "adt.transfer"),
    ("imp", "finished"): ("adt.discharge", "adt.discharge"),
    ("imp", "completed"): ("adt.discharge", "adt.discharge"),
}


def _get_lowercase_text(value, *path) -> str:
    return (text(value, *path) or "").lower()


def _normalize_system(coding) -> str:
    return (
        (text(coding, "system") or "")
        .replace(".example", ".org")
        .replace(".EXAMPLE", ".ORG")
    )


def _classify_observation(resource) -> dict:
    systems = (
        "http://terminology.hl7.org/codesystem/observation-category",
        "http://hl7.org/fhir/observation-category",
    )
    categories = [
        _get_lowercase_text(coding, "code")
        for category in items(resource, "category")
        for coding in items(category, "coding")
        if _normalize_system(coding).lower() in systems
    ]
    loinc_codings = [
        coding
        for coding in items(resource, "code", "coding")
        if _normalize_system(coding).lower() == "http://loinc.org"
    ]
    is_vital = any(
        _normalize_system(coding) == "http://loinc.org"
        and text(coding, "code") in _VITALS
        for coding in loinc_codings
    )
    topic = (
        "rpm.observation.created" if is_vital or "vital-signs" in categories else None
    )
    if "laboratory" in categories or (loinc_codings and not is_vital):
        topic = {"final": "results.final.v1"}.get(
            _get_lowercase_text(resource, "status"), "results.prelim"
        )
    return {
        "is_lab": "laboratory" in categories,
        "is_loinc": bool(loinc_codings),
        "known_vital": is_vital,
        "topic": topic,
    }


def _resolve_topic(resource, action=None) -> str | None:
    status = _get_lowercase_text(resource, "status")
    has_active_status = status in (
        "booked",
        "proposed",
        "pending",
        "arrived",
        "checked-in",
        "accepted",
    )
    topics = {resource_type: topic for resource_type, (topic, _) in _TYPES.items()} | {
        "Observation": _classify_observation(resource)["topic"],
        "Encounter": _ENCOUNTER_TOPICS.get(
            (_get_lowercase_text(resource, "class", "code"), status), (None, None)
        )[action == "UpdateResource"],
        "Appointment": (
            "scheduling.created"
            if has_active_status or action in ("CreateResource", "UpdateResource")
            else None
        ),
    }
    return topics.get(resource["resourceType"])


def _get_patient_ref(resource) -> str | None:
    actors = [
        text(participant, "actor", "reference") or ""
        for participant in items(resource, "participant")
    ]
    patient_actor = (
        first(actors, lambda actor: "Patient/" in actor)
        if resource["resourceType"] == "Appointment"
        else None
    )
    return first(
        [text(resource, "subject", "reference"), patient_actor],
        lambda ref: ref is not None,
    )


def _build_event(resource, topic) -> dict:
    resource_type = resource["resourceType"]
    timestamps = [
        text(resource, *path.split("."))
        for path in f"{_TYPES[resource_type][1]} meta.lastUpdated".split()
    ]
    occurred_at = first([*timestamps, PUBLISHED_AT], bool)
    resource_id = "no-id" if text(resource, "id") is None else resource["id"]
    event_id = hashlib.sha256(
        ":".join([resource_type, resource_id, occurred_at]).encode()
    ).hexdigest()
    return {
        "resource_type": resource_type,
        "resource_id": resource_id,
        "topic": topic,
        "event_id": event_id,
        "occurred_at": occurred_at,
    }


def _decode_payload(message: dict):
    try:
        return parse(base64.b64decode(message["data"], validate=True))
    except (TypeError, ValueError):
        return NOT_JSON


def _route_notification(body: str | None, store: dict) -> tuple:
    """Route a notification and return (status, reason, topic, resource)."""
    document = parse(body)
    is_push = isinstance(get_path(document, "message"), dict)
    if document is NOT_JSON or (is_push and "data" not in document["message"]):
        return "error", "missing data" if is_push else "invalid json", None, None
    payload = _decode_payload(document["message"]) if is_push else document
    if not isinstance(payload, dict):
        return (
            "error",
            "decode failed" if payload is NOT_JSON else "not an object",
            None,
            None,
        )
    if payload.keys() >= {
        "event_id",
        "topic",
        "resource_type",
        "resource",
        "provenance",
    }:
        return "skipped", None, None, None
    resource = (
        parse(payload["resource"])
        if text(payload, "resource") is not None
        else payload.get("resource", payload)
    )
    if (
        "name" in payload
        and (
            resource := store.get(tuple((text(payload, "name") or "").split("/")[-2:]))
        )
        is None
    ):
        return "error", "fetch failed", None, None
    if not text(resource, "resourceType"):
        return "ignored", "no resourceType", None, None
    topic = _resolve_topic(
        resource,
        text(document, "message", "attributes", "action") or text(payload, "action"),
    )
    return (
        ("ok", None, topic, resource)
        if topic
        else ("ignored", "no mapping", None, None)
    )


def _read_notifications(folder) -> dict:
    return {
        row["message_id"]: row["body"]
        for row in read_rows(folder, "bus_messages")
        if row["topic"] == "fhir.changes"
    }


def route_resources(folder):
    for (resource_type, resource_id), resource in read_current_resources(
        folder
    ).items():
        yield {
            "resource_type": resource_type,
            "resource_id": resource_id,
            "topic_plain": _resolve_topic(resource),
            "topic_create": _resolve_topic(resource, "CreateResource"),
            "topic_update": _resolve_topic(resource, "UpdateResource"),
            "patient_ref": _get_patient_ref(resource),
        }


def route_observations(folder):
    return [
        {"resource_id": resource_id} | _classify_observation(resource)
        for (resource_type, resource_id), resource in read_current_resources(
            folder
        ).items()
        if resource_type == "Observation"
    ]


def replay_history_events(folder):
    events = [
        _build_event(resource, topic)
        for resource in read_current_resources(folder).values()
        if (topic := _resolve_topic(resource))
    ]
    max_timestamp = datetime.max.replace(tzinfo=UTC)
    events.sort(
        key=lambda event: (
            instant(event["occurred_at"]) or max_timestamp,
            event["resource_type"],
            event["resource_id"],
        )
    )
    for sequence, event in enumerate(events):
        occurred_at = instant(event["occurred_at"])
        yield event | {
            "event_day": occurred_at and occurred_at.date(),
            "sequence": sequence,
        }


def resolve_notifications(folder):
    store = read_current_resources(folder)
    for message_id, body in _read_notifications(folder).items():
        payload = parse(body)
        if isinstance(message := get_path(payload, "message"), dict):
            payload = _decode_payload(message) if "data" in message else None
        if (
            isinstance(payload, dict)
            and "name" in payload
            and _route_notification(body, store)[0] != "skipped"
        ):
            segments = tuple((text(payload, "name") or "").split("/"))
            key = segments[-2:] if len(segments) > 1 else (None, None)
            resource = json.dumps(store[key]) if key in store else None
            yield dict(
                zip(
                    ("message_id", "resource_type", "resource_id", "resource"),
                    (message_id, *key, resource),
                )
            )


def change_feed_outcomes(folder):
    store = read_current_resources(folder)
    for message_id, body in _read_notifications(folder).items():
        yield dict(
            zip(
                ("message_id", "status", "reason", "topic"),
                (message_id, *_route_notification(body, store)),
            )
        )


def publish_envelopes(folder):
    store = read_current_resources(folder)
    for message_id, body in _read_notifications(folder).items():
        _, _, topic, resource = _route_notification(body, store)
        if topic:
            event = _build_event(resource, topic)
            yield event | {
                "message_id": message_id,
                "published_at": PUBLISHED_AT,
                "patient_ref": _get_patient_ref(resource),
                "resource": json.dumps(resource),
                "source_system": "gcp.fhir.changes",
                "logic_id": "bridge.router.v4",
                "inputs_span": f"[{event['occurred_at']},{PUBLISHED_AT}]",
            }


def dead_letter_messages(folder):
    lines = read_rows(folder, "ndjson_lines")
    run_ids = sorted({line["run_id"] for line in lines})
    snapshots = [
        current(line for line in lines if line["run_id"] in run_ids[:attempt])
        for attempt in range(1, 6)
    ]
    for message_id, body in _read_notifications(folder).items():
        attempt_failed = [
            _route_notification(body, store)[0] == "error" for store in snapshots
        ]
        if attempt_failed[0]:
            yield {
                "message_id": message_id,
                "reason": _route_notification(body, snapshots[0])[1],
                "attempts": (
                    5 if all(attempt_failed) else attempt_failed.index(False) + 1
                ),
                "dead_lettered": all(attempt_failed),
            }


JOBS = (
    route_resources,
    route_observations,
    replay_history_events,
    resolve_notifications,
    change_feed_outcomes,
    publish_envelopes,
    dead_letter_messages,
)
