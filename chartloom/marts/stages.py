"""Reconstruction of emergency visits from ward events."""

from pyspark.sql import DataFrame

from chartloom.events.routing import TOPICS
from chartloom.functions.sql import cols, literal
from chartloom.functions.times import HOUR, MINUTE, elapsed

# Maps each visit milestone to (timestamp column, topic). The earliest timestamp on that topic is used.
_MILESTONES = {
    "arrival_at": ("occurred_at", TOPICS.triage),
    "triage_at": ("published_at", TOPICS.triage),
    "decision_at": ("published_at", TOPICS.admit_decision),
    "bed_at": ("published_at", TOPICS.admit),
    "discharge_at": ("published_at", TOPICS.discharge),
}


def compute_visit_stages(events: DataFrame, session_gap_hours: int = 12) -> DataFrame:
    """Return one row per visit, with its milestone timestamps and the minutes between them.

    Events without an encounter reference are sessionised: an inactivity gap longer than `session_gap_hours`
    starts a new visit. Events in the same time bucket of that length always belong to the same visit, so
    they are pre-aggregated. The gap detection window then processes only one row per bucket, even for
    patients with many events.
    """
    gap_us = session_gap_hours * HOUR
    keys = ["patient_ref", "encounter_ref"]
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY block)"
    milestones = {
        name: f"min({column}) FILTER (WHERE topic = {literal(topic)})"
        for name, (column, topic) in _MILESTONES.items()
    }
    return (
        events.where("patient_ref IS NOT NULL")
        .groupBy(
            *keys,
            *cols(
                block=f"IF(encounter_ref IS NULL, floor(unix_micros(published_at) / {gap_us}), 0)"
            ),
        )
        .agg(
            *cols(
                first_event_at="min(published_at)",
                last_event_at="max(published_at)",
                events="count(*)",
                **milestones,
            )
        )
        .selectExpr(
            "*",
            f"unix_micros(first_event_at) - unix_micros(lag(last_event_at) {window}) > {gap_us} AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) {window} AS visit_no")
        .groupBy(*keys, "visit_no")
        .agg(
            *cols(
                first_event_at="min(first_event_at)",
                events="sum(events)",
                **{name: f"min({name})" for name in milestones},
            )
        )
        .drop("visit_no")
        .select(
            "*",
            *cols(
                wait_minutes=elapsed("arrival_at", "triage_at", MINUTE),
                boarding_minutes=elapsed("decision_at", "bed_at", MINUTE),
                total_minutes=elapsed("arrival_at", "discharge_at", MINUTE),
            ),
        )
    )
