"""Streaming statistics of remotely monitored vital signs, per facility and sliding window.

A window is a sequence of five-minute panes with mergeable count, sum, min and max aggregates (Li et al., "No pane, no
gain", 2005). Each stored window also holds the aggregates of its first pane, so a batch reads only the affected panes
and their neighbours. Stored readings are rescanned only when one is superseded and its pane must be recomputed.
"""

from pyspark.sql import DataFrame

from chartloom.events.envelopes import (
    EVENT_IDENTITY_COLUMNS,
    parse_envelopes_for_topics,
)
from chartloom.events.routing import TOPICS
from chartloom.functions.documents import Fhir, parse_strict
from chartloom.functions.sql import cols, evaluate_once, record
from chartloom.functions.times import DAY, MINUTE
from chartloom.operators.joins import lookup_join, union_all
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.store import Commit, TableStore
from chartloom.streaming.batches import (
    LATEST_REVISION,
    partition_day,
    append_revision,
    with_adjacent_days,
)
from chartloom.streaming.event_log import (
    EVENT_TABLES,
    PANE_DURATION,
    EventChange,
    Extent,
    ingest_events,
)

WINDOWS = GrowingTable(
    "windows", ("pane", "facility", "code"), "window_day", LATEST_REVISION
)
TABLES = (*EVENT_TABLES, WINDOWS)

# Aggregate function used to merge each metric across panes.
_MERGE_AGGREGATES = {
    "readings": "sum",
    "total": "sum",
    "min_value": "min",
    "max_value": "max",
}
_PANE_KEY = "struct(facility, code, pane) AS pane_key"


def extract_vital_readings(messages: DataFrame) -> DataFrame:
    """Extract the `code` and numeric `value` from remote monitoring envelopes, dropping rows that lack either."""
    observation = Fhir("observation")
    return (
        evaluate_once(
            parse_envelopes_for_topics(messages, [TOPICS.remote_vitals]),
            observation=parse_strict("resource"),
        )
        .select(
            *EVENT_IDENTITY_COLUMNS,
            "facility",
            *cols(
                code=observation.code("code"),
                value=observation.number("valueQuantity.value"),
            ),
        )
        .where("code IS NOT NULL AND value IS NOT NULL")
    )


def update_panes(commit: Commit, messages: DataFrame, minutes: int = 15) -> None:
    """Upsert the `windows` affected by a batch of bus messages. Windows left empty get null aggregates."""
    n_panes, remainder = divmod(minutes * MINUTE, PANE_DURATION)
    if remainder or not 0 < n_panes <= DAY // PANE_DURATION:
        raise ValueError(
            "a window must last a multiple of five minutes, and one day at most"
        )
    change = ingest_events(commit, extract_vital_readings(messages))
    partial_aggregates = [_readings_to_panes(change.accepted)]
    if not change.is_first:
        partial_aggregates += _read_prior_panes(change, n_panes - 1)

    def merge_aggregates(condition: str) -> str:
        return record(
            **{
                name: f"{agg_fn}({name}) FILTER (WHERE {condition})"
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )

    windows = (
        union_all(partial_aggregates)
        .selectExpr("*", f"explode(sequence(0, {n_panes - 1})) AS place")
        .selectExpr("* EXCEPT (pane)", "pane - place AS pane")
        .groupBy(*WINDOWS.key)
        .agg(
            *cols(
                whole=merge_aggregates("true"),
                first_pane=merge_aggregates("place = 0"),
                touched="bool_or(touched)",
            )
        )
        .where("touched")
        .select(
            *WINDOWS.key,
            "whole.*",
            "first_pane",
            *cols(window_start=f"timestamp_micros(pane * {PANE_DURATION})"),
        )
    )
    append_revision(
        commit,
        WINDOWS,
        windows.select("*", *cols(window_day=partition_day("window_start"))),
    )


def read_current_windows(store: TableStore, slide_minutes: int = 5) -> DataFrame:
    """Read the statistics of every non-empty window that starts at a multiple of `slide_minutes`."""
    windows = WINDOWS.current(store).where(
        f"readings IS NOT NULL AND pane * {PANE_DURATION} % {slide_minutes * MINUTE} = 0"
    )
    metrics = ("readings", "total / readings AS mean_value", "min_value", "max_value")
    return windows.selectExpr(
        "facility", "code", "window_start", *metrics, "window_day"
    )


def _readings_to_panes(readings: DataFrame) -> DataFrame:
    metrics = cols(
        readings="1L",
        total="value",
        min_value="value",
        max_value="value",
        touched="true",
    )
    return readings.select(*WINDOWS.key, *metrics)


def _read_prior_panes(change: EventChange, pane_radius: int) -> list[DataFrame]:
    """Read partial aggregates from earlier batches for panes within `pane_radius` of a changed pane."""
    changed_extent = Extent.of(change.changed, pane_radius)
    days = with_adjacent_days(with_adjacent_days(changed_extent.days, -1), 1)
    nearby_windows = WINDOWS.current(change.store, days).where(
        changed_extent.near(pane_radius, pane_radius)
    )
    panes = nearby_windows.selectExpr(*WINDOWS.key, "first_pane.*", _PANE_KEY)
    if not (superseded_extent := Extent.of(change.displaced)).days:
        return [panes]
    # Min and max are not invertible, so panes with superseded readings must be recomputed.
    stale_panes = change.displaced.selectExpr(
        *WINDOWS.key, _PANE_KEY, "true AS touched"
    ).distinct()
    remaining = (
        change.remaining(superseded_extent.days)
        .where(superseded_extent.near(0, 0))
        .selectExpr("*", _PANE_KEY)
    )
    recomputed = _readings_to_panes(
        lookup_join(
            remaining, stale_panes.select("pane_key"), ["pane_key"], "left_semi"
        )
    )
    return [panes.join(stale_panes, "pane_key", "left_anti"), stale_panes, recomputed]
