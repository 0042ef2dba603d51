"""Build, validate and parse business event envelopes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events import shapes
from chartloom.events.routing import TOPICS, Topics
from chartloom.functions.documents import to_json_text, may_contain_strings
from chartloom.functions.sql import cols, literal, is_in, record
from chartloom.functions.times import parse_date, format_utc
from chartloom.operators.ordered import top_per_key

PROVENANCE_SCHEMA = shapes.ObjectSchema(
    {
        "source_system": shapes.TEXT,
        "logic_id": shapes.TEXT,
        "inputs_span": shapes.TEXT,
        "trace": shapes.TEXT.or_null(),
    }
)
ENVELOPE_SCHEMA = shapes.ObjectSchema(
    {
        "event_id": shapes.TEXT,
        "topic": shapes.TEXT,
        "occurred_at": shapes.INSTANT,
        "published_at": shapes.INSTANT,
        "patient_ref": shapes.TEXT.or_null(),
        "encounter_ref": shapes.TEXT.or_null(),
        "visit_number": shapes.TEXT.or_null(),
        "facility": shapes.TEXT.or_null(),
        "department": shapes.TEXT.or_null(),
        "bed_ref": shapes.TEXT.or_null(),
        "correlation_id": shapes.TEXT.or_null(),
        "sequence": shapes.COUNT.or_null(),
        "resource_type": shapes.TEXT,
        "resource_id": shapes.TEXT.or_null(),
        "resource": shapes.TEXT,
        "content_schema": shapes.TEXT.or_null(),
        "provenance": PROVENANCE_SCHEMA,
    }
)

# Parsed envelope columns required for deduplication and storage.
EVENT_IDENTITY_COLUMNS = (
    "message_id",
    "event_key",
    "key_day",
    "occurred_at",
    "published_at",
)


@dataclass(frozen=True)
class Publisher:
    """Provenance metadata identifying an envelope's publisher."""

    source_system: str = "gcp.fhir.changes"
    logic_id: str = "bridge.router.v4"
    origin: str = "bridge"


def with_event_fields(routed_df: DataFrame, published_at: datetime) -> DataFrame:
    """Add `published_at`, `occurred_at` and `event_id` to routed resources.

    The ID hash uses the raw timestamp string and excludes the topic, so all events for the same
    Encounter share an ID.
    """
    published_at_expr = literal(format_utc(published_at, "+00:00"))
    return routed_df.selectExpr(
        "* EXCEPT (resource_id)",
        "coalesce(resource_id, 'no-id') AS resource_id",
        f"{published_at_expr} AS published_at",
        f"coalesce(stated_time, {published_at_expr}) AS occurred_at",
    ).selectExpr(
        "*",
        "sha2(concat_ws(':', resource_type, resource_id, occurred_at), 256) AS event_id",
    )


def build_envelope_json(
    publisher: Publisher = Publisher(),
    extra_fields: Sequence[str] = (),
    resource_json: str = to_json_text("resource"),
) -> str:
    """Build SQL that serializes a `with_event_fields` row to a compact envelope, with the resource as a JSON string."""
    passthrough_fields = (
        "event_id",
        "topic",
        "occurred_at",
        "published_at",
        "patient_ref",
        "resource_type",
        "resource_id",
    )
    envelope = record(
        **{name: name for name in (*passthrough_fields, *extra_fields)},
        resource=resource_json,
        provenance=record(
            source_system=literal(publisher.source_system),
            logic_id=literal(publisher.logic_id),
            inputs_span="concat('[', occurred_at, ',', published_at, ']')",
            trace="string(NULL)",
        ),
    )
    return f"to_json({envelope}, map('ignoreNullFields', 'false'))"


def filter_event_messages(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Return bus messages expected to contain envelopes, excluding the changes and insights topics."""
    return messages.where(f"NOT {is_in('topic', (topics.changes, topics.insights))}")


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Validate bus messages and parse envelope fields into typed columns, which are reliable only if `valid` is true.

    Duplicates share an `event_key`. `event_id` alone is insufficient because an admission and its
    discharge have the same ID. Duplicates also share `key_day`, the first date in the resource, which
    narrows key lookups against stored events. The message's `topic` column is renamed to `bus_topic`.
    """
    validated_df = ENVELOPE_SCHEMA.check(
        filter_event_messages(messages).withColumnRenamed("topic", "bus_topic")
    )
    first_date = parse_date(r"regexp_extract(resource, '\"(2\\d{3}-\\d\\d-\\d\\d)', 1)")
    return validated_df.select("*", *cols(**ENVELOPE_SCHEMA.columns())).selectExpr(
        "* EXCEPT (message)",
        "sha2(to_json(array(event_id, topic, resource)), 256) AS event_key",
        f"coalesce({first_date}, DATE '1970-01-01') AS key_day",
    )


def parse_envelopes_for_topics(
    messages: DataFrame, topic_names: Sequence[str]
) -> DataFrame:
    """Return valid, parsed envelopes for the given topics. A text prefilter avoids parsing most other messages."""
    candidates = messages.where(may_contain_strings("body", topic_names))
    return parse_envelopes(candidates).where(f"valid AND {is_in('topic', topic_names)}")


def deduplicate_events(envelopes: DataFrame) -> DataFrame:
    """Keep the earliest published envelope for each `event_key`, regardless of arrival order."""
    return top_per_key(envelopes, ["event_key"], ["published_at", "message_id"])
