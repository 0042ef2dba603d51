"""Factory helpers for hand-written test records and expected job output."""

from datetime import date, datetime, timedelta
from tests.support.tables import NOW, parse_utc


def to_timestamp(value: str | int | None) -> datetime | None:
    """Convert an ISO string, or a number of days before the extract time, to a timestamp."""
    return (
        NOW - timedelta(value) if isinstance(value, int) else value and parse_utc(value)
    )


def patient(patient_id: str, birth_date_iso: str, **overrides) -> dict:
    return {
        "patient_id": patient_id,
        "birth_date": date.fromisoformat(birth_date_iso),
        "gender": "F",
        **overrides,
    }


def visit(
    encounter_id: str, start, stop=None, kind: str | None = None, **overrides
) -> dict:
    times = {"start_ts": to_timestamp(start), "stop_ts": to_timestamp(stop)}
    return {
        "encounter_id": encounter_id,
        "patient_id": "ann",
        "encounter_class": kind,
        "code": "V",
        **times,
        **overrides,
    }


def entry(
    entry_id: int,
    kind: str,
    code: str,
    start,
    stop=None,
    visit_id: str | None = None,
    **overrides
) -> dict:
    times = {"start_ts": to_timestamp(start), "stop_ts": to_timestamp(stop)}
    return {
        "entry_id": entry_id,
        "kind": kind,
        "patient_id": "ann",
        "encounter_id": visit_id,
        "code": code,
        **times,
        **overrides,
    }


def make_observation(
    code: str, observed, value: float | None = None, **overrides
) -> dict:
    return {
        "patient_id": "ann",
        "code": code,
        "observed_at": to_timestamp(observed),
        "value_num": value,
        **overrides,
    }


def state(
    pathway: str, seq: int, name: str, entered, exited=None, **extra_fields
) -> dict:
    times = {"entered_at": to_timestamp(entered), "exited_at": to_timestamp(exited)}
    return dict(
        patient_id="ann",
        pathway=pathway,
        seq=seq,
        state_name=name,
        state_type=name,
        **times,
        **extra_fields
    )


def make_payer(payer_id: str, programme: str, services: list[str], **overrides) -> dict:
    defaults = dict.fromkeys(
        ("deductible", "copay", "coinsurance", "monthly_premium", "adjustment_rate"), 0
    )
    return {
        "payer_id": payer_id,
        "programme": programme,
        "services": services,
        **defaults,
        **overrides,
    }
