"""Match streaming lab orders to their final results, whichever arrives first, and alert on overdue orders.

Each pending order acts as a timer that expires four hours after it was placed. Orders are partitioned and sorted by
time, so advancing the store's clock reads only newly expired timers. Spark's built-in timers would need a watermark,
which drops late results. Here a result still matches no matter how late it arrives, and retracts the alert.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from chartloom.events.envelopes import (
    EVENT_IDENTITY_COLUMNS,
    parse_envelopes_for_topics,
)
from chartloom.events.routing import TOPICS
from chartloom.functions.sql import cols, case_when, literal, is_in
from chartloom.functions.times import HOUR, MINUTE, elapsed
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import Min
from chartloom.operators.temporal import as_of_join
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore
from chartloom.streaming.batches import (
    LATEST_REVISION,
    Feed,
    append_revision,
    run_feeds,
    with_adjacent_days,
)
from chartloom.streaming.event_log import (
    EVENT_TABLES,
    PANE_DURATION,
    Extent,
    ingest_events,
    pane_index,
)

DUE_HOURS = 4

ORDERS = GrowingTable("orders", ("pane", "message_id"), "order_day", LATEST_REVISION)
ALERTS = GrowingTable("alerts", ("revision", "message_id"), "report_day")
TABLES = (*EVENT_TABLES, ORDERS, ALERTS)

_DUE_INTERVAL = f"INTERVAL {DUE_HOURS} HOURS"
_DUE_AT = f"ordered_at + {_DUE_INTERVAL}"
_DUE_PANES = DUE_HOURS * HOUR // PANE_DURATION
_IS_PENDING = "(resulted_at IS NULL AND NOT withdrawn)"
_ORDER_COLUMNS = ("message_id", "correlation_id", "ordered_at", "resulted_at")


def monitor_orders(
    bus: DataFrame, store: TableStore, now: datetime, every: str | None = None
) -> None:
    """Match orders and results from new messages, then advance the clock to `now`.

    With `every`, the clock also advances to wall-clock time on each batch and when an order falls due on an idle bus.
    """

    def tick(only_if_due: bool = False) -> None:
        advance_clock(store, _wall_clock(), only_if_due)

    run_feeds(
        [
            Feed(
                bus,
                store,
                track_orders,
                TABLES,
                tick if every else None,
                on_timer=partial(tick, True),
            )
        ],
        every,
    )
    advance_clock(store, now)


def match_results(events: DataFrame) -> DataFrame:
    """Match each order to its next final result by correlation id, setting `resulted_at` if it met the deadline."""
    orders = _extract_orders(events)
    results = events.where(f"topic = {literal(TOPICS.results_final)}")
    matched = as_of_join(
        orders,
        results,
        ["correlation_id"],
        "ordered_at",
        "occurred_at",
        forward=True,
        next_at=Min("occurred_at"),
    )
    resulted_at_expr = f"IF(next_at <= {_DUE_AT}, next_at, NULL)"
    return matched.select(
        *orders.columns, *cols(resulted_at=resulted_at_expr, withdrawn="false")
    )


def track_orders(commit: Commit, messages: DataFrame) -> None:
    """Upsert the `orders` affected by a batch of bus messages, and emit alerts for those past their deadline."""
    envelopes = parse_envelopes_for_topics(
        messages, [TOPICS.orders, TOPICS.results_final]
    )
    change = ingest_events(
        commit, envelopes.select(*EVENT_IDENTITY_COLUMNS, "topic", "correlation_id")
    )
    if change.is_first:
        append_revision(commit, ORDERS, match_results(change.accepted))
        return
    changed_extent = Extent.of(change.changed, _DUE_PANES)
    # An order placed before midnight can get its result the next day.
    days = with_adjacent_days(changed_extent.days, -1)
    is_affected = f"{is_in('order_day', days)} AND {changed_extent.near(_DUE_PANES, 0)}"
    candidates = change.events(with_adjacent_days(days, 1)).where(
        changed_extent.near(_DUE_PANES, _DUE_PANES)
    )
    related = lookup_join(
        candidates,
        change.changed.select("correlation_id").distinct(),
        ["correlation_id"],
        "left_semi",
    )
    matched = match_results(
        materialize(
            related.unionByName(change.accepted.where("correlation_id IS NULL"))
        )
    )
    withdrawn = _extract_orders(change.displaced).select(
        "*", *cols(resulted_at="timestamp(NULL)", withdrawn="true")
    )
    append_revision(commit, ORDERS, matched.where(is_affected).unionByName(withdrawn))
    if clock := _read_clock(commit.store):
        previously_pending = ORDERS.current(commit.store, days).where(
            f"{is_affected} AND {_IS_PENDING}"
        )
        expired = commit.written(ORDERS.name).where(f"{_DUE_AT} < {literal(clock)}")
        joined = expired.join(
            previously_pending.selectExpr("message_id", "true AS waited"),
            "message_id",
            "left",
        )
        _append_alerts(
            commit, joined.where(f"{_IS_PENDING} != (waited IS TRUE)"), clock
        )


def advance_clock(store: TableStore, now: datetime, only_if_due: bool = False) -> None:
    """Advance the clock to `now` and alert on newly overdue orders. The clock never moves backwards.

    With `only_if_due`, nothing is written unless an order became overdue, so commits don't accumulate on an idle bus.
    """
    clock, now = _read_clock(store), (
        now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)
    )
    if clock and clock >= now:
        return
    if clock:
        first_day = (clock - timedelta(hours=DUE_HOURS)).date()
        days = [
            first_day + timedelta(offset)
            for offset in range((now.date() - first_day).days + 1)
        ]
        first_pane, last_pane = (
            pane_index(f"{literal(timestamp)} - {_DUE_INTERVAL}")
            for timestamp in (clock, now)
        )
        is_in_range = f"pane BETWEEN {first_pane} AND {last_pane} AND {_DUE_AT} >= {literal(clock)}"
        candidates = ORDERS.current(store, days).where(is_in_range)
    else:
        candidates = ORDERS.current(store)
    overdue = candidates.where(f"{_IS_PENDING} AND {_DUE_AT} < {literal(now)}")
    if only_if_due and overdue.isEmpty():
        return
    with store.commit() as commit:
        _append_alerts(commit, overdue, now)
        commit.replace(
            "clock", store.spark.sql(f"SELECT {literal(now.isoformat())} AS reached")
        )


def read_current_orders(store: TableStore) -> DataFrame:
    """Read the latest state of each order, excluding withdrawn ones."""
    return (
        ORDERS.current(store)
        .where("NOT withdrawn")
        .select(*_ORDER_COLUMNS, "order_day")
    )


def compute_order_status(orders: DataFrame, now: datetime) -> DataFrame:
    """Compute each stored order's turnaround time and status as of `now`."""
    statuses = [
        ("resulted_at IS NOT NULL", "'resulted'"),
        (f"{_DUE_AT} < {literal(now)}", "'overdue'"),
    ]
    return orders.drop("order_day").select(
        "*",
        *cols(
            turnaround_minutes=elapsed("ordered_at", "resulted_at", MINUTE),
            status=case_when(statuses, "'pending'"),
        ),
    )


def _extract_orders(events: DataFrame) -> DataFrame:
    return events.where(f"topic = {literal(TOPICS.orders)}").selectExpr(
        "message_id",
        "correlation_id",
        "occurred_at AS ordered_at",
        "pane",
        "event_day AS order_day",
    )


def _wall_clock() -> datetime:
    return datetime.now(UTC)


def _read_clock(store: TableStore) -> datetime | None:
    return (
        datetime.fromisoformat(store.read("clock").first().reached)
        if store.has("clock")
        else None
    )


def _append_alerts(commit: Commit, orders: DataFrame, clock: datetime) -> None:
    """Append an `overdue` alert per order, or a retraction: `resulted`, or `withdrawn` if the order was superseded."""
    alert = case_when(
        [("withdrawn", "'withdrawn'"), (_IS_PENDING, "'overdue'")], "'resulted'"
    )
    alert_columns = cols(
        alert=alert, reported_at=literal(clock), report_day=literal(clock.date())
    )
    append_revision(commit, ALERTS, orders.select(*_ORDER_COLUMNS, *alert_columns))
