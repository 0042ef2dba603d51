"""Backfill event topics from stored history."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events.envelopes import build_envelope_json, with_event_fields
from chartloom.events.routing import (
    TOPICS,
    Topics,
    build_topic_expr,
    with_routing_fields,
)
from chartloom.functions.sql import cols, evaluate_once
from chartloom.functions.times import end_micros, parse_instant
from chartloom.operators.ordered import Sum, running
from chartloom.sources.layout import text_lines
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Output

_EVENT_COLUMNS = ("resource_type", "resource_id", "topic", "event_id", "occurred_at")


def build_replay_events(
    resources: DataFrame, now: datetime, topics: Topics = TOPICS
) -> DataFrame:
    """Build one event per routable resource, with its `envelope` and a gapless `sequence` in event-time order."""
    routed_df = evaluate_once(
        with_routing_fields(resources), topic=build_topic_expr(topics=topics)
    ).where("topic IS NOT NULL")
    events = materialize(
        with_event_fields(routed_df, now).select(
            *_EVENT_COLUMNS,
            "published_at",
            "patient_ref",
            "resource",
            *cols(occurred_ts=parse_instant("occurred_at")),
        )
    )
    sort_keys = [end_micros("occurred_ts"), "resource_type", "resource_id"]
    return running(events, [], sort_keys, sequence=Sum("1", before=True)).select(
        *_EVENT_COLUMNS,
        *cols(
            event_day="date(occurred_ts)",
            sequence="sequence",
            envelope=build_envelope_json(extra_fields=["sequence"]),
        ),
    )


def partition_by_day(events: DataFrame) -> Output:
    """Build NDJSON output partitioned by day, plus an `undated` partition. File names sort in sequence order."""
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    envelopes = events.selectExpr(
        "envelope", "sequence", "coalesce(string(event_day), 'undated') AS day"
    )
    return text_lines(
        envelopes.repartitionByRange(num_partitions, "sequence").sortWithinPartitions(
            "day", "sequence"
        ),
        "envelope",
        ["day"],
    )
