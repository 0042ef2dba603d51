"""Batch jobs that route stored resources and validate published messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.events import replay
from chartloom.events.envelopes import ENVELOPE_SCHEMA, filter_event_messages
from chartloom.events.insights import INSIGHT_SCHEMA
from chartloom.events.routing import (
    CREATE,
    ROUTED_TYPES,
    TOPICS,
    UPDATE,
    build_topic_expr,
    with_routing_fields,
)
from chartloom.functions.sql import cols, literal
from chartloom.ingest.resources import get_latest_resources
from chartloom.operators.ordered import top_per_key
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.scratch import materialize
from chartloom.sources.store import open_store


def route_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current resource's patient reference and its topic for each change action."""
    resources = with_routing_fields(
        get_latest_resources(Extract(spark, data_dir).located_lines())
    )
    topic_cols = cols(
        topic_plain=build_topic_expr(),
        topic_create=build_topic_expr(literal(CREATE)),
        topic_update=build_topic_expr(literal(UPDATE)),
    )
    return resources.select("resource_type", "resource_id", *topic_cols, "patient_ref")


def route_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify observations as lab results or remote vital signs, returning the topic and routing flags."""
    observations = with_routing_fields(
        get_latest_resources(Extract(spark, data_dir).located_lines(), ["Observation"])
    )
    return observations.select(
        "resource_id",
        "is_lab",
        "is_loinc",
        "known_vital",
        *cols(topic=build_topic_expr()),
    )


def replay_history_events(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write stored history as envelopes in event-time order, partitioned by day, overwriting any previous replay."""
    resources = get_latest_resources(
        Extract(spark, data_dir).located_lines(), ROUTED_TYPES
    )
    with open_store(spark, out, "replay").commit() as commit:
        commit.replace("events", replay.build_replay_events(resources, now))
        events = commit.written("events")
        commit.replace("envelopes", replay.partition_by_day(events))
    return events.drop("envelope")


def validate_envelopes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate published envelopes, report schema violations, and dead-letter invalid messages."""
    validated_df = ENVELOPE_SCHEMA.check(
        filter_event_messages(Extract(spark, data_dir).bus_messages)
    )
    projected_df = validated_df.selectExpr(
        "message_id",
        "topic",
        "received_at",
        "IF(valid, NULL, body) AS body",
        "valid",
        "violations",
    )
    validation_results = materialize(
        top_per_key(projected_df, ["message_id"], ["received_at"])
    )
    open_store(spark, out, "envelope-check").replace(
        TOPICS.dead_events, validation_results.where("NOT valid").drop("valid")
    )
    return validation_results.select("message_id", "valid", "violations")


def validate_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate published insights and report schema violations."""
    insights = Extract(spark, data_dir).bus_messages.where(
        f"topic = {literal(TOPICS.insights)}"
    )
    return (
        INSIGHT_SCHEMA.check(insights)
        .select("message_id", "valid", "violations")
        .distinct()
    )
