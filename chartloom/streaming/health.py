"""Freshness and data quality metrics for each event topic."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events.envelopes import ENVELOPE_SCHEMA, filter_event_messages
from chartloom.events.shapes import get_field
from chartloom.functions.sql import cols, literal
from chartloom.functions.times import SECOND, elapsed
from chartloom.operators.joins import union_all
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit
from chartloom.streaming.batches import filter_new_messages

SEEN_MESSAGES = GrowingTable("seen", ["message_id"], "received_day")
TABLES = (SEEN_MESSAGES,)

_COUNTERS = (
    "deliveries",
    "messages",
    "invalid",
    "without_patient",
    "without_encounter",
)
_MAX_METRICS = ("last_published_at", "max_delay_seconds")


def update_totals(commit: Commit, batch: DataFrame) -> None:
    """Aggregate a batch of bus messages into the `totals` table, using `seen` to deduplicate redeliveries."""
    patient, encounter, published = (
        get_field("message", key)
        for key in ("patient_ref", "encounter_ref", "published_at")
    )
    metrics = ENVELOPE_SCHEMA.check(filter_event_messages(batch)).select(
        "message_id",
        "topic",
        "received_at",
        *cols(
            messages="1",
            invalid="int(NOT valid)",
            without_patient=f"int(valid AND {patient.is_null()})",
            without_encounter=f"int(valid AND {encounter.is_null()})",
            last_published_at=f"IF(valid, {published.instant()}, NULL)",
            max_delay_seconds=elapsed("last_published_at", "received_at", SECOND),
        ),
    )
    delivery_counts = materialize(
        metrics.groupBy(metrics.columns).agg(*cols(deliveries="count(*)"))
    )
    new_messages = filter_new_messages(delivery_counts, commit.store, SEEN_MESSAGES)
    partial_totals = [
        delivery_counts.select("topic", "deliveries"),
        new_messages.drop("deliveries"),
    ]
    if commit.store.has("totals"):
        partial_totals.append(commit.store.read("totals"))
    agg_exprs = {name: f"sum({name})" for name in _COUNTERS} | {
        name: f"max({name})" for name in _MAX_METRICS
    }
    commit.replace(
        "totals", union_all(partial_totals).groupBy("topic").agg(*cols(**agg_exprs))
    )
    SEEN_MESSAGES.append(
        commit,
        new_messages.selectExpr("message_id", "date(received_at) AS received_day"),
    )


def build_health_report(totals: DataFrame, now: datetime) -> DataFrame:
    """Compute staleness and null rates per topic from the stored totals."""
    return totals.select(
        "topic",
        "deliveries",
        "messages",
        "invalid",
        "last_published_at",
        *cols(
            staleness_seconds=elapsed("last_published_at", literal(now), SECOND),
            max_delay_seconds="max_delay_seconds",
            patient_null_rate="try_divide(without_patient, messages - invalid)",
            encounter_null_rate="try_divide(without_encounter, messages - invalid)",
        ),
    )
