import base64
import json
from pathlib import Path

from chartloom.events import jobs
from chartloom.events.envelopes import with_event_fields
from chartloom.events.notifications import route_changes
from tests.support import plain_events
from tests.support.tables import NOW, create_dataframe, read_output_table

STORE_SCHEMA = "resource_type string, resource_id string, line_bytes binary, generated_ts timestamp"


def observation(code=None, category=None, status="final") -> dict:
    system = "http://terminology.hl7.org/CodeSystem/observation-category"
    return {
        "resourceType": "Observation",
        "status": status,
        "code": {
            "coding": [{"system": "http://loinc.org", "code": code}] if code else []
        },
        "category": [{"coding": [{"system": system, "code": category}]}],
    }


def encounter(class_code: str, status: str) -> dict:
    period = {"start": "2025-01-01T00:00:00Z"}
    return {
        "resourceType": "Encounter",
        "id": "e1",
        "class": {"code": class_code},
        "status": status,
        "period": period,
    }


def make_push_message(data: str, action=None) -> dict:
    return {
        "message": {
            "data": base64.b64encode(data.encode()).decode(),
            "attributes": {"action": action},
        }
    }


def route_messages(spark, bodies, **options):
    messages_df = create_dataframe(
        spark, "message_id long, body string", enumerate(bodies)
    )
    store_df = create_dataframe(
        spark,
        STORE_SCHEMA,
        [("Procedure", "p1", b'{"raw": {"resourceType": "Procedure", "id": "p1"}}')],
    )
    return (
        with_event_fields(route_changes(messages_df, store_df, **options), NOW)
        .drop("resource")
        .orderBy("message_id")
        .collect()
    )


def test_routing_scenarios(spark):
    # All messages, including the malformed ones, are synthetic test data.
    scenarios = [
        (observation(category="laboratory"), "results.final.v1"),
        (observation(category="laboratory", status="amended"), "results.prelim"),
        (observation("8867-4"), "rpm.observation.created"),
        (observation("8867-4", "laboratory"), "results.final.v1"),
        (observation("85354-9", "vital-signs"), "results.final.v1"),
        (observation(), "no mapping"),
        (encounter("EMER", "arrived"), "ed.triage"),
        (encounter("EMER", "finished"), "no mapping"),
        (encounter("imp", "In-Progress"), "adt.admit"),
        (
            make_push_message(
                json.dumps(encounter("IMP", "in-progress")), "UpdateResource"
            ),
            "adt.transfer",
        ),
        ({"resource": json.dumps(encounter("IMP", "finished"))}, "adt.discharge"),
        ({"resourceType": "ServiceRequest"}, "orders.created"),
        ({"resourceType": "MedicationRequest"}, "meds.ordered"),
        ({"resourceType": "MedicationAdministration"}, "meds.administered"),
        ({"resourceType": "DocumentReference"}, "notes.created"),
        ({"resourceType": "Appointment", "status": "cancelled"}, "no mapping"),
        (
            {
                "resourceType": "Appointment",
                "status": "cancelled",
                "action": "UpdateResource",
            },
            "scheduling.created",
        ),
        ({"name": "stores/main/fhir/Procedure/p1"}, "procedures.performed"),
        ({"name": "stores/main/fhir/Procedure/p2"}, "fetch failed"),
        ({"resourceType": "Patient", "name": [{"family": "Test"}]}, "fetch failed"),
        ({"resource": "hello"}, "no resourceType"),
        (
            dict.fromkeys(
                ["event_id", "topic", "resource_type", "resource", "provenance"]
            ),
            "skipped",
        ),
        ({"message": {}}, "missing data"),
        (make_push_message("stores/main/fhir/Procedure/p1"), "decode failed"),
        ([], "not an object"),
    ]
    routed_rows = route_messages(
        spark, [*(json.dumps(body) for body, _ in scenarios), "{bad", None]
    )
    assert [row.topic or row.reason or row.status for row in routed_rows] == [
        *(outcome for _, outcome in scenarios),
        *["invalid json"] * 2,
    ]
    adt_event_ids = {
        row.event_id for row in routed_rows if (row.topic or "").startswith("adt.")
    }
    assert adt_event_ids == {
        "48232a4325625266f91f884e68d7d243e5af8c7525c572784721342555179951"
    }


def test_accepts_bare_resource_names_when_enabled(spark):
    routed_rows = route_messages(
        spark,
        [
            json.dumps(make_push_message(data))
            for data in ("stores/main/fhir/Procedure/p1", "junk")
        ],
        accept_bare_names=True,
    )
    assert [row.topic or row.reason for row in routed_rows] == [
        "procedures.performed",
        "decode failed",
    ]


def test_replay_writes_valid_ordered_envelopes_and_overwrites_previous_output(
    spark, awkward_dir, out
):
    event_count = jobs.replay_history_events(spark, awkward_dir, out).count()
    files = sorted(Path(out).glob("envelopes/*/day=*/part-*"))
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    assert [json.loads(line)["sequence"] for line in lines] == list(range(event_count))
    for file in files:
        # Unparseable timestamps are passed through unchanged.
        expected_violations = (
            ["occurred_at"] if file.parent.name == "day=undated" else []
        )
        assert all(
            plain_events.envelope_violations(line) == expected_violations
            for line in file.read_bytes().splitlines()
        )
    assert files[-1].parent.name == "day=undated"
    jobs.replay_history_events(spark, awkward_dir, out)
    assert len(read_output_table(spark, out, "envelopes")) == event_count


def test_invalid_envelopes_are_dead_lettered_with_their_violations(
    spark, awkward_dir, out
):
    invalid_count = (
        jobs.validate_envelopes(spark, awkward_dir, out).where("NOT valid").count()
    )
    dlq_rows = read_output_table(spark, out, "dlq.events")
    assert len(dlq_rows) == invalid_count > 0
    assert all(
        row["violations"] == ",".join(plain_events.envelope_violations(row["body"]))
        for row in dlq_rows
    )
