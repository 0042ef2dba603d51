"""Operational alerts for high bed occupancy and missed follow-up visits."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events.insights import build_insight_documents
from chartloom.functions.clinical import IS_CLOSED, IS_INPATIENT, VISIT_CLASS, is_living
from chartloom.functions.sql import cols, case_when, literal, is_in
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import Min
from chartloom.operators.temporal import as_of_join
from chartloom.sources.store import Output

BASELINE_DAYS = 28

FOLLOWUP_DAYS = 14
FOLLOWUP_CLASSES = ("ambulatory", "outpatient", "wellness")


def detect_high_occupancy(census: DataFrame) -> DataFrame:
    """Compare midnight occupancy with its trailing mean (`usual`) and set `alert` where it exceeds `threshold`.

    Occupancy is modelled as a Poisson count, so the threshold is two standard deviations (2 * sqrt(mean))
    above the mean.
    """
    baseline_window = f"""OVER (PARTITION BY organization_id ORDER BY unix_date(census_date)
        RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    baseline_mean = f"coalesce(sum(occupied) {baseline_window}, 0) / {BASELINE_DAYS}"
    return census.select(
        "organization_id", "census_date", "occupied", *cols(usual=baseline_mean)
    ).select(
        "*",
        *cols(
            threshold="usual + 2 * sqrt(greatest(usual, 1))",
            alert="occupied > threshold",
        ),
    )


def build_capacity_insights(occupancy: DataFrame, now: datetime) -> Output:
    """Build one `capacity.alert` insight per alert, valid for its census date."""
    return build_insight_documents(
        occupancy.where("alert"),
        "capacity.alert",
        about=["organization_id", "census_date"],
        valid_from="timestamp(census_date)",
        valid_until="timestamp(census_date + 1)",
        inputs_from=f"timestamp(census_date - {BASELINE_DAYS})",
        provenance={"logic_id": "'capacity.alert/poisson-threshold'"},
        payload=["occupied", "usual", "threshold"],
        now=now,
    )


def discharge_followups(
    encounters: DataFrame, patients: DataFrame, now: datetime
) -> DataFrame:
    """Return each inpatient discharge with its first follow-up visit by `due_at`, if any, and a `status`.

    The status is `seen`, `deceased` (died by the deadline), `missed`, or `due` if the deadline has not passed.
    """
    now_sql = literal(now)
    discharges = encounters.where(
        f"{IS_INPATIENT} AND {IS_CLOSED} AND stop_ts <= {now_sql}"
    ).selectExpr(
        "encounter_id",
        "patient_id",
        "stop_ts AS discharged_at",
        f"stop_ts + INTERVAL {FOLLOWUP_DAYS} DAYS AS due_at",
    )
    followup_visits = encounters.where(
        f"{is_in(VISIT_CLASS, FOLLOWUP_CLASSES)} AND start_ts <= {now_sql}"
    )
    with_next_visit = as_of_join(
        discharges,
        followup_visits,
        ["patient_id"],
        "discharged_at",
        "start_ts",
        strict=True,
        forward=True,
        next_at=Min("start_ts"),
    )
    status_cases = [
        ("seen_at IS NOT NULL", "'seen'"),
        (f"NOT {is_living(now)} AND death_date <= due_at", "'deceased'"),
        (f"due_at < {now_sql}", "'missed'"),
    ]
    return lookup_join(
        with_next_visit, patients.select("patient_id", "death_date"), ["patient_id"]
    ).select(
        *discharges.columns,
        *cols(
            seen_at="IF(next_at <= due_at, next_at, NULL)",
            status=case_when(status_cases, "'due'"),
        ),
    )


def build_followup_insights(followups: DataFrame, now: datetime) -> Output:
    """Build one `discharge.followup` reminder per discharge whose follow-up is still due."""
    return build_insight_documents(
        followups.where("status = 'due'"),
        "discharge.followup",
        about=["encounter_id"],
        valid_from="discharged_at",
        valid_until="due_at",
        inputs_from="discharged_at",
        provenance={"logic_id": f"'discharge.followup/{FOLLOWUP_DAYS}-days'"},
        payload=["patient_id"],
        now=now,
    )
