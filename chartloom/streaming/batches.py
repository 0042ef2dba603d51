"""Exactly-once processing of streaming micro-batches into stored tables."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.sql import literal
from chartloom.session import settings
from chartloom.sources.compaction import GrowingTable, compact_if_due
from chartloom.sources.concurrency import spread
from chartloom.sources.filesystem import Folder
from chartloom.sources.store import Commit, TableStore, create_empty_df

LATEST_REVISION = ("revision DESC",)


@dataclass(frozen=True)
class Feed:
    """A streaming job that writes each micro-batch to a store with `apply` and periodically compacts `tables`.

    A batch's writes and its ID are committed atomically, so a batch replayed after a crash is either skipped or
    applied from scratch. The `after` hook runs at least once after each commit. Spark does not trigger a batch
    without input, so a long-running feed also calls `on_timer` once per trigger interval, never during a batch.
    """

    stream: DataFrame
    store: TableStore
    apply: Callable[[Commit, DataFrame], None]
    tables: Sequence[GrowingTable] = ()
    after: Callable[[], None] | None = None
    session_settings: Mapping[str, str] = field(default_factory=dict)
    on_timer: Callable[[], None] | None = None
    _writing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @contextmanager
    def running(self, trigger_interval: str | None) -> Iterator[StreamingQuery]:
        store = self.store
        # With a different job or a missing checkpoint, Spark's batch IDs would no longer match the committed input.
        if store.progress and store.progress["job"] != self.apply.__name__:
            raise ValueError(f"{store.path} is kept by another streaming job")
        if store.progress and not Folder(store.spark, store.path).exists("_stream"):
            raise FileNotFoundError(
                f"{store.path} has lost its record of the input it has read"
            )
        writer = self.stream.writeStream.foreachBatch(self._apply_once)
        triggered_writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with settings(store.spark, self.session_settings):
            query = triggered_writer.start(checkpointLocation=f"{store.path}/_stream")
        try:
            yield query
        finally:
            query.stop()
        if not store.names():
            # No input has arrived yet, so apply an empty batch to create the tables that readers expect.
            with store.commit() as initial_commit:
                self.apply(
                    initial_commit, create_empty_df(store.spark, self.stream.schema)
                )

    def tick(self) -> None:
        """Call `on_timer` if the first batch has already created the tables."""
        if self.on_timer:
            with self._writing:
                if self.store.names():
                    self.on_timer()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            if self.store.progress and batch_id <= self.store.progress["batch"]:
                # Spark commits streaming state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with self.store.commit(
                    progress={"job": self.apply.__name__, "batch": batch_id}
                ) as commit:
                    self.apply(commit, spread(batch_df))
            if self.after:
                self.after()
            compact_if_due(self.store, self.tables, batch_id + 1)


def run_feeds(feeds: Sequence[Feed], trigger_interval: str | None = None) -> None:
    """Drain each feed in turn or, given a `trigger_interval` like "1 minute", run all concurrently until one stops."""
    for feed_group in [feeds] if trigger_interval else [[feed] for feed in feeds]:
        with ExitStack() as stack:
            queries = [
                stack.enter_context(feed.running(trigger_interval))
                for feed in feed_group
            ]
            interval_seconds, last_tick = (
                _interval_to_seconds(feed_group[0].store.spark, trigger_interval)
                if trigger_interval
                else math.inf
            ), monotonic()
            while not any(query.awaitTermination(1) for query in queries):
                if monotonic() - last_tick >= interval_seconds:
                    for feed in feed_group:
                        feed.tick()
                    last_tick = monotonic()


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = f"timestamp_micros(0) + cast({literal(interval)} AS interval)"
    return spark.sql(f"SELECT unix_micros({epoch_plus_interval}) / 1e6").first()[0]


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Commit, DataFrame], None],
    trigger_interval: str | None = None,
    tables: Sequence[GrowingTable] = (),
) -> None:
    """Run a single `Feed`."""
    run_feeds([Feed(stream_df, store, process_batch, tables)], trigger_interval)


def partition_day(time_expr: str) -> str:
    """Return SQL for a timestamp's partition date, clamping sentinels such as year 1 or 9999 to two boundary dates."""
    return f"least(greatest(date({time_expr}), DATE '1900-01-01'), DATE '2199-12-31')"


def collect_distinct_days(df: DataFrame, date_expr: str) -> list[date]:
    """Return the sorted distinct values of a date expression. Dates have low cardinality, so collecting is safe."""
    return sorted(value for (value,) in df.selectExpr(date_expr).distinct().collect())


def filter_new_messages(
    messages_df: DataFrame, store: TableStore, table: GrowingTable
) -> DataFrame:
    """Return the messages whose ID is not yet in `table`, which must be partitioned by `received_day`.

    A redelivered message keeps its original `received_at`, so only the days in the batch are scanned.
    """
    if not store.has(table.name):
        return messages_df
    existing_df = table.find(
        store, messages_df.selectExpr("message_id", "date(received_at) AS received_day")
    )
    return messages_df.join(existing_df.select("message_id"), "message_id", "left_anti")


def with_adjacent_days(days: Iterable[date], offset_days: int) -> list[date]:
    """Return `days` plus the day before each if `offset_days` is -1, or the day after each if it is 1."""
    return sorted(
        {day + timedelta(offset) for day in days for offset in (0, offset_days)}
    )


def append_revision(commit: Commit, table: GrowingTable, df: DataFrame) -> None:
    """Append rows with the commit version as their `revision`."""
    table.append(commit, df.selectExpr("*", f"{commit.version} AS revision"))
