"""Streaming jobs over the message bus.

Each job processes new messages and returns its stored result. Rerun it with the same `out` to
resume, or pass a trigger interval as `every`, such as "1 minute", to keep it running.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartloom.events.notifications import (
    VersionSource,
    decode,
    fetch_referenced_resources,
)
from chartloom.events.routing import TOPICS, Topics
from chartloom.functions.documents import UNLIMITED_JSON_OPTIONS
from chartloom.functions.sql import cols, literal, is_in
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import top_per_key
from chartloom.session import configure
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.store import TableStore, open_store
from chartloom.streaming import board, event_log, health, labs, resource_index, vitals
from chartloom.streaming.batches import run_stream
from chartloom.streaming.router import ROUTER_TABLES, ChangeRouter

_APPEND_TABLES = {
    table.name: table
    for tables in (
        event_log.TABLES,
        vitals.TABLES,
        labs.TABLES,
        health.TABLES,
        resource_index.TABLES,
        ROUTER_TABLES,
    )
    for table in tables
}

_PUBLISHED_FIELDS = """
    event_id string, topic string, occurred_at string, published_at string, patient_ref string,
    resource_type string, resource_id string, resource string,
    provenance struct<source_system string, logic_id string, inputs_span string>"""


def _make_index_refresher(
    extract: Extract, store: TableStore
) -> Callable[[], VersionSource]:
    """Build a callable that refreshes the index in the store's `resources` folder and returns its lookup function."""
    index = resource_index.ResourceIndex(
        TableStore(extract.spark, f"{store.path}/resources")
    )
    return lambda: index.catch_up(extract.stream("ndjson_lines")).find


def _route_feed(extract: Extract, router: ChangeRouter, every: str | None) -> None:
    """Route the change feed, refreshing the resource index once for a backlog or per batch for a live feed."""
    if every:
        replace(router, now=None).consume(
            extract.bus_stream(), _make_index_refresher(extract, router.store), every
        )
    else:
        router.consume(
            extract.bus_stream(), cache(_make_index_refresher(extract, router.store))
        )


def resolve_notifications(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the resource index and fetch the resource that each change notification references."""
    extract = Extract(spark, data_dir)
    find_versions = _make_index_refresher(extract, open_store(spark, out, "router"))()
    changes = extract.bus_messages.where(f"topic = {literal(TOPICS.changes)}")
    notifications = decode(top_per_key(changes, ["message_id"], ["received_at"])).where(
        "names_resource AND NOT is_echo"
    )
    key_columns = cols(
        resource_type="named_type", resource_id="IF(named_type IS NULL, NULL, named_id)"
    )
    fetched = fetch_referenced_resources(
        notifications.drop("body", "enclosed"), find_versions
    )
    return fetched.select("message_id", *key_columns, *cols(resource="fetched_json"))


def change_feed_outcomes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    every: str | None = None,
) -> DataFrame:
    """Route the change feed and report the outcome of each notification's first attempt."""
    router = ChangeRouter(open_store(spark, out, "router"), now)
    _route_feed(Extract(spark, data_dir), router, every)
    return (
        router.outcomes()
        .where("attempt = 1")
        .select("message_id", "status", "reason", "topic")
    )


def publish_envelopes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    every: str | None = None,
    topics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Route the change feed to business topics and return the published envelopes. `topics` overrides topic names."""
    router = ChangeRouter(
        open_store(spark, out, "router"), now, Topics(**(topics or {}))
    )
    _route_feed(Extract(spark, data_dir), router, every)
    return (
        router.published()
        .selectExpr(
            "message_id",
            f"inline(array(from_json(value, {literal(_PUBLISHED_FIELDS)}, {UNLIMITED_JSON_OPTIONS})))",
        )
        .selectExpr("* EXCEPT (provenance)", "provenance.*")
    )


def dead_letter_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Retry failed notifications with one more run of resources visible per attempt, then dead-letter the rest."""
    extract = Extract(spark, data_dir)
    router = ChangeRouter(open_store(spark, out, "router"), now)
    find_versions = _make_index_refresher(extract, router.store)()
    first_runs = (
        extract.ndjson_lines.select("run_id")
        .distinct()
        .orderBy("run_id")
        .take(router.max_attempts)
    )

    def make_version_source(attempt: int) -> VersionSource:
        return lambda keys: find_versions(keys).where(
            is_in("run_id", [run_id for (run_id,) in first_runs[:attempt]])
        )

    router.consume(extract.bus_stream(), lambda: make_version_source(1))
    while attempts_made := router.waiting().selectExpr("min(attempt)").first()[0]:
        router.retry(make_version_source(attempts_made + 1))
    return router.failures()


def load_events_table(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Load deduplicated events into a typed table and register the `events_parsed` view over it."""
    store = open_store(spark, out, "events")
    run_stream(
        Extract(spark, data_dir).bus_stream(),
        store,
        event_log.load_events,
        every,
        event_log.TABLES,
    )
    events = event_log.with_parsed_resource(event_log.read_events(store))
    events.createOrReplaceTempView("events_parsed")
    return events.select(
        "message_id",
        "event_id",
        "topic",
        "occurred_at",
        "published_at",
        "patient_ref",
        "encounter_ref",
        "facility",
        "correlation_id",
        "sequence",
        "resource_type",
        "provenance.logic_id",
        "resource_parsed",
        "resource_status",
    )


def vitals_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain statistics per vital sign and facility over 15-minute windows that slide every 5 minutes."""
    store = open_store(spark, out, "vitals")
    run_stream(
        Extract(spark, data_dir).bus_stream(),
        store,
        vitals.update_panes,
        every,
        vitals.TABLES,
    )
    return vitals.read_current_windows(store).drop("window_day")


def ed_board(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain a board of each patient's current stage, from triage to discharge."""
    store = open_store(spark, out, "board")
    board.keep_board(Extract(spark, data_dir).bus_stream(), store, every)
    return board.read_current_stages(store)


def bed_queue(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Update the board, publish its cards as insights, and list the patients waiting for a bed."""
    store = open_store(spark, out, "board")
    board.keep_board(Extract(spark, data_dir).bus_stream(), store)
    stages = board.read_current_stages(store)
    store.replace("insights", board.build_board_cards(stages, now))
    return board.build_bed_queue(stages, now)


def pending_labs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    every: str | None = None,
) -> DataFrame:
    """Track lab orders and their turnaround times, flagging those without a final result within four hours."""
    store = open_store(spark, out, "labs")
    labs.monitor_orders(Extract(spark, data_dir).bus_stream(), store, now, every)
    return labs.compute_order_status(labs.read_current_orders(store), now)


def overdue_lab_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    every: str | None = None,
) -> DataFrame:
    """Alert once when a lab order becomes overdue, and emit a retraction if a late message invalidates the alert."""
    store = open_store(spark, out, "labs")
    labs.monitor_orders(Extract(spark, data_dir).bus_stream(), store, now, every)
    return store.read("alerts").drop("revision", "report_day")


def topic_health(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    every: str | None = None,
) -> DataFrame:
    """Monitor freshness, redeliveries, invalid messages and null rates on every event topic."""
    store = open_store(spark, out, "topic-health")
    run_stream(
        Extract(spark, data_dir).bus_stream(),
        store,
        health.update_totals,
        every,
        health.TABLES,
    )
    return health.build_health_report(store.read("totals"), now)


def compact_stream_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact a stopped stream's append tables to one folder per partition and report file and row count changes."""
    stores = [
        TableStore(configure(spark), path)
        for path in (store_dir, f"{store_dir}/resources")
    ]
    if not (stream_stores := [store for store in stores if store.progress]):
        raise ValueError(f"no streaming job has written to {store_dir}")

    def compute_table_stats(store: TableStore, name: str, phase: str) -> DataFrame:
        df = store.read(name)
        metrics = {
            f"files_{phase}": str(len(df.inputFiles())),
            f"rows_{phase}": "count(*)",
        }
        return df.select(*cols(table_name=literal(name), **metrics))

    table_stats = []
    for store in stream_stores:
        for name in filter(store.has, _APPEND_TABLES):
            table_stats.append(compute_table_stats(store, name, "before"))
            _APPEND_TABLES[name].compact(store, whole=True)
            table_stats.append(compute_table_stats(store, name, "after"))
    all_stats = union_all(table_stats)
    return all_stats.groupBy("table_name").agg(
        *cols(**{metric: f"max({metric})" for metric in all_stats.columns[1:]})
    )
