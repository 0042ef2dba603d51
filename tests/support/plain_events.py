"""Pure-Python reference implementations of the event envelope and insight jobs."""

from datetime import timedelta
from statistics import fmean

from tests.support.plain_json import (
    NOT_JSON,
    code,
    group_by,
    instant,
    number,
    parse,
    text,
)
from tests.support.tables import NOW, read_rows

_STAGES = {
    "ed.triage": "triaged",
    "ed.admit_decision": "boarding",
    "adt.admit": "admitted",
    "adt.transfer": "transferred",
    "adt.discharge": "discharged",
}

_CHECKS = {
    "text": lambda value: isinstance(value, str),
    "instant": lambda value: instant(value) is not None,
    "object": lambda value: isinstance(value, dict),
    "count": lambda value: number(value) is not None and value >= 0 and value % 1 == 0,
}

# Fields grouped by the type check they must pass; a trailing "?" marks them as nullable.
_ENVELOPE_RULES = {
    "text": "event_id topic resource_type resource provenance.source_system provenance.logic_id provenance.inputs_span",
    "instant": "occurred_at published_at",
    "text?": """patient_ref encounter_ref visit_number facility department bed_ref correlation_id resource_id
        content_schema provenance.trace""",
    "count?": "sequence",
    "object": "provenance",
}
_INSIGHT_RULES = {
    "text": "insight_id insight_type provenance.logic_id provenance.inputs_span",
    "instant": "valid_from provenance.last_refresh_ts",
    "instant?": "valid_until",
    "object": "payload provenance",
}


def _find_violations(body: str | None, rules: dict, closed: bool) -> list[str]:
    message = parse(body)
    if not isinstance(message, dict):
        return ["body"]
    checks = {key: check for check, keys in rules.items() for key in keys.split()}
    if isinstance(message.get("provenance"), dict):
        message |= {
            f"provenance.{key}": value for key, value in message["provenance"].items()
        }
    else:
        checks = {key: check for key, check in checks.items() if "." not in key}
    invalid_keys = [
        key
        for key, check in checks.items()
        if not (
            _CHECKS[check.rstrip("?")](message.get(key))
            or (check.endswith("?") and message.get(key) is None)
        )
    ]
    return sorted(
        invalid_keys + [key for key in message if closed and key not in checks]
    )


def envelope_violations(body: str | None) -> list[str]:
    return _find_violations(body, _ENVELOPE_RULES, closed=True)


def insight_violations(body: str | None) -> list[str]:
    return _find_violations(body, _INSIGHT_RULES, closed=False)


def _read_deliveries(folder) -> list[dict]:
    return [
        row
        for row in read_rows(folder, "bus_messages")
        if row["topic"] not in ("fhir.changes", "insights")
    ]


def _deduplicate_deliveries(deliveries) -> list[dict]:
    return list({row["message_id"]: row for row in deliveries}.values())


def _parse_valid_envelopes(messages):
    for message in messages:
        if not envelope_violations(message["body"]):
            envelope = parse(message["body"])
            times = {
                name: instant(envelope, name)
                for name in ("occurred_at", "published_at")
            }
            yield envelope | times | {
                "message_id": message["message_id"],
                "received_at": message["received_at"],
            }


def _read_events(folder, topics=None) -> list[dict]:
    events_by_key = group_by(
        _parse_valid_envelopes(_read_deliveries(folder)),
        lambda event: (event["event_id"], event["topic"], event["resource"]),
    )
    deduplicated = [
        min(group, key=lambda event: (event["published_at"], event["message_id"]))
        for group in events_by_key.values()
    ]
    return [
        event for event in deduplicated if topics is None or event["topic"] in topics
    ]


def _validate_messages(messages, validator):
    for message in _deduplicate_deliveries(messages):
        violations = validator(message["body"])
        yield {
            "message_id": message["message_id"],
            "valid": not violations,
            "violations": ",".join(violations),
        }


def _minutes_between(start, stop) -> float | None:
    return (stop - start).total_seconds() / 60 if start and stop else None


def validate_envelopes(folder):
    return _validate_messages(_read_deliveries(folder), envelope_violations)


def validate_insights(folder):
    return _validate_messages(
        [
            row
            for row in read_rows(folder, "bus_messages")
            if row["topic"] == "insights"
        ],
        insight_violations,
    )


def load_events_table(folder):
    passthrough_columns = """message_id event_id topic occurred_at published_at patient_ref encounter_ref facility correlation_id
        resource_type""".split()
    for event in _read_events(folder):
        resource = parse(event["resource"])
        yield {name: event.get(name) for name in passthrough_columns} | {
            "sequence": (
                None if event.get("sequence") is None else int(event["sequence"])
            ),
            "logic_id": event["provenance"]["logic_id"],
            "resource_parsed": resource is not NOT_JSON,
            "resource_status": text(resource, "status"),
        }


def vitals_windows(folder):
    windows = {}
    for event in _read_events(folder, ["rpm.observation.created"]):
        resource = parse(event["resource"])
        event_time = event["occurred_at"]
        if (
            code(resource, "code") is not None
            and (value := number(resource, "valueQuantity", "value")) is not None
        ):
            latest_start = event_time.replace(
                minute=event_time.minute // 5 * 5, second=0, microsecond=0
            )
            for offset in (0, 5, 10):
                key = (
                    event.get("facility"),
                    code(resource, "code"),
                    latest_start - timedelta(minutes=offset),
                )
                windows.setdefault(key, []).append(value)
    for key, values in windows.items():
        yield dict(zip(("facility", "code", "window_start"), key)) | {
            "readings": len(values),
            "mean_value": fmean(values),
            "min_value": min(values),
            "max_value": max(values),
        }


def _read_moves(folder) -> list[dict]:
    return [
        event
        for event in _read_events(folder, _STAGES)
        if event.get("patient_ref") is not None
    ]


def ed_board(folder):
    for patient_ref, events in group_by(
        _read_moves(folder), lambda event: event["patient_ref"]
    ).items():
        latest_event = max(
            events,
            key=lambda event: (
                event["published_at"],
                list(_STAGES).index(event["topic"]),
                event["message_id"],
            ),
        )
        yield {
            "patient_ref": patient_ref,
            "stage": _STAGES[latest_event["topic"]],
            "since": latest_event["published_at"],
            "facility": latest_event.get("facility"),
            "bed_ref": latest_event.get("bed_ref"),
            "on_board": latest_event["topic"] != "adt.discharge",
        }


def bed_queue(folder):
    boarding = sorted(
        (row for row in ed_board(folder) if row["stage"] == "boarding"),
        key=lambda row: (row["since"], row["patient_ref"]),
    )
    for queue in group_by(boarding, lambda row: row["facility"]).values():
        for position, row in enumerate(queue, 1):
            queue_fields = {
                "place": position,
                "waiting_minutes": _minutes_between(row["since"], NOW),
            }
            yield queue_fields | {
                name: row[name] for name in ("facility", "patient_ref", "since")
            }


def pending_labs(folder):
    results = group_by(
        _read_events(folder, ["results.final.v1"]),
        lambda event: event.get("correlation_id"),
    ) | {None: []}
    for order in _read_events(folder, ["orders.created"]):
        ordered_at, due_at = order["occurred_at"], order["occurred_at"] + timedelta(
            hours=4
        )
        result_times = [
            result["occurred_at"]
            for result in results.get(order.get("correlation_id"), [])
        ]
        resulted_at = min(
            (time for time in result_times if ordered_at <= time <= due_at),
            default=None,
        )
        yield {
            "message_id": order["message_id"],
            "correlation_id": order.get("correlation_id"),
            "ordered_at": ordered_at,
            "resulted_at": resulted_at,
            "turnaround_minutes": _minutes_between(ordered_at, resulted_at),
            "status": (
                "resulted" if resulted_at else "overdue" if due_at < NOW else "pending"
            ),
        }


def overdue_lab_alerts(folder):
    for order in pending_labs(folder):
        if order.pop("status") == "overdue":
            del order["turnaround_minutes"]
            yield order | {"alert": "overdue", "reported_at": NOW}


def time_in_stage(folder):
    sorted_events = sorted(_read_moves(folder), key=lambda event: event["published_at"])
    events_by_encounter = group_by(
        sorted_events, lambda event: (event["patient_ref"], event.get("encounter_ref"))
    )
    for (patient_ref, encounter_ref), events in events_by_encounter.items():
        visits = [[events[0]]]
        for previous, event in zip(events, events[1:]):
            if encounter_ref is None and event["published_at"] - previous[
                "published_at"
            ] > timedelta(hours=12):
                visits.append([])
            visits[-1].append(event)
        for visit in visits:
            stage_start_times = {
                event["topic"]: event["published_at"] for event in reversed(visit)
            }
            arrival_at = min(
                (
                    event["occurred_at"]
                    for event in visit
                    if event["topic"] == "ed.triage"
                ),
                default=None,
            )
            triage_at, decision_at, bed_at, _, discharge_at = map(
                stage_start_times.get, _STAGES
            )
            yield {
                "patient_ref": patient_ref,
                "encounter_ref": encounter_ref,
                "first_event_at": visit[0]["published_at"],
                "events": len(visit),
                "arrival_at": arrival_at,
                "triage_at": triage_at,
                "decision_at": decision_at,
                "bed_at": bed_at,
                "discharge_at": discharge_at,
                "wait_minutes": _minutes_between(arrival_at, triage_at),
                "boarding_minutes": _minutes_between(decision_at, bed_at),
                "total_minutes": _minutes_between(arrival_at, discharge_at),
            }


def topic_health(folder):
    for topic, deliveries in group_by(
        _read_deliveries(folder), lambda row: row["topic"]
    ).items():
        valid_events = list(_parse_valid_envelopes(_deduplicate_deliveries(deliveries)))
        last_published_at = max(
            (event["published_at"] for event in valid_events), default=None
        )
        yield {
            "topic": topic,
            "deliveries": len(deliveries),
            "messages": len(_deduplicate_deliveries(deliveries)),
            "invalid": len(_deduplicate_deliveries(deliveries)) - len(valid_events),
            "last_published_at": last_published_at,
            "staleness_seconds": last_published_at
            and (NOW - last_published_at).total_seconds(),
            "max_delay_seconds": max(
                (
                    (event["received_at"] - event["published_at"]).total_seconds()
                    for event in valid_events
                ),
                default=None,
            ),
            "patient_null_rate": last_published_at
            and fmean(event.get("patient_ref") is None for event in valid_events),
            "encounter_null_rate": last_published_at
            and fmean(event.get("encounter_ref") is None for event in valid_events),
        }


JOBS = (
    validate_envelopes,
    validate_insights,
    load_events_table,
    vitals_windows,
    ed_board,
    bed_queue,
    pending_labs,
    overdue_lab_alerts,
    time_in_stage,
    topic_health,
)
