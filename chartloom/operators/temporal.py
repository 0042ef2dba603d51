"""Temporal joins that avoid a Cartesian product of each patient's visits and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, case_when, literal
from chartloom.functions.times import DAY, END_OF_TIME, HOUR
from chartloom.operators.joins import lookup_join, union_all
from chartloom.operators.ordered import Max, Min, SplitWindow, Sum, running

# Cell widths in microseconds for `join_intervals`. The last handles open-ended and very long intervals.
_CELL_WIDTHS = (2 * HOUR, 4 * DAY, 200 * DAY, 10_000 * DAY, END_OF_TIME)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    *,
    strict: bool = False,
    forward: bool = False,
    **aggregates: Sum | Min | Max,
) -> DataFrame:
    """For each probe row, add aggregates over the facts with the same key at or before its timestamp.

    `strict` excludes facts with an equal timestamp, and `forward` looks ahead instead of back. Use
    `Max("struct(time, value)")` for the latest value. Both sides are unioned, sorted and scanned once.
    """
    sign = "-" if forward else ""
    # Facts have a null _probe, so they sort before probes with the same timestamp.
    probe_rows = probes.selectExpr(
        "*",
        f"{sign}unix_micros({probe_time}) - {int(strict)} AS _at",
        "xxhash64(*) AS _probe",
    )
    fact_rows = facts.where(
        " AND ".join(f"{column} IS NOT NULL" for column in [*keys, fact_time])
    ).selectExpr(
        *keys,
        f"{sign}unix_micros({fact_time}) AS _at",
        *(
            f"{aggregate.value} AS _fact_{name}"
            for name, aggregate in aggregates.items()
        ),
    )
    fact_aggregates = {
        name: type(aggregate)(f"_fact_{name}") for name, aggregate in aggregates.items()
    }
    window = SplitWindow.fit(
        union_all([probe_rows, fact_rows]), keys, ["_at", "_probe"]
    )
    if window.has_large_ties:
        # Facts with the same timestamp cannot be split across slices, so pre-aggregate them into one row.
        agg_exprs = {
            aggregate.value: aggregate.fold.format(aggregate.value)
            for aggregate in fact_aggregates.values()
        }
        fact_rows = fact_rows.groupBy(*keys, "_at").agg(*cols(**agg_exprs))
    windowed = window.running(union_all([probe_rows, fact_rows]), **fact_aggregates)
    return windowed.where("_probe IS NOT NULL").select(*probes.columns, *aggregates)


def count_recent(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    *,
    strict: bool = False,
    **counts: tuple[str, int],
) -> DataFrame:
    """Count matching facts in a lookback window for each distinct probe row, e.g. `labs=("is_lab", 7)` for 7 days.

    Both bounds are inclusive, unless `strict` excludes the probe's own timestamp. Each count is the
    difference between a running total at the two bounds, so its cost is independent of the window length.
    """
    lookbacks = {name: days * DAY + 1 for name, (_, days) in counts.items()}
    window_bounds = probes.selectExpr(
        "*",
        f"explode({literal([int(strict), *sorted(set(lookbacks.values()))])}) AS _back",
    )
    aggregates = {
        name: Sum(f"int({condition})") for name, (condition, _) in counts.items()
    }
    running_totals = as_of_join(
        window_bounds,
        facts,
        keys,
        f"timestamp_micros(unix_micros({probe_time}) - _back)",
        fact_time,
        **aggregates,
    )
    differences = {
        name: f"max({name}) - max({name}) FILTER (WHERE _back = {lookback})"
        for name, lookback in lookbacks.items()
    }
    return running_totals.groupBy(*probes.columns).agg(*cols(**differences))


def trim_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, stop: str, row_id: str
) -> DataFrame:
    """Make each key's intervals disjoint by assigning overlaps to the interval that starts first.

    `start` (inclusive) and `stop` (exclusive) are in microseconds. Adds the trimmed bounds as
    `span_start` and `span_stop`, and drops intervals that become empty.
    """
    return (
        running(intervals, keys, [start, row_id], _covered=Max(stop, before=True))
        .selectExpr(
            *intervals.columns,
            f"greatest({start}, _covered) AS span_start",
            f"{stop} AS span_stop",
        )
        .where("span_start < span_stop")
    )


def join_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_time: str
) -> DataFrame:
    """Join points to intervals with the same key where `span_start <= point_time < span_stop`, in microseconds.

    This is a binned range join. Each interval is assigned to the one or two cells it overlaps in the finest
    grid whose cells are at least as long as it is, and each point probes its own cell in every grid. A point
    is therefore compared only with intervals that are close relative to their length, however long the key's history.
    """
    cell_width = case_when(
        (
            (f"span_stop - span_start <= {width}", str(width))
            for width in _CELL_WIDTHS[:-1]
        ),
        str(_CELL_WIDTHS[-1]),
    )
    binned_intervals = (
        intervals.where("span_start < span_stop")
        .selectExpr("*", f"{cell_width} AS _width")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('span_start')}, {_cell_index_sql('(span_stop - 1)')})) AS _cell",
        )
    )
    binned_points = points.selectExpr(
        "*", f"explode({literal(_CELL_WIDTHS)}) AS _width"
    ).selectExpr("*", f"{_cell_index_sql(point_time)} AS _cell")
    in_interval = f"span_start <= {point_time} AND {point_time} < span_stop"
    return lookup_join(
        binned_points,
        binned_intervals,
        [*keys, "_width", "_cell"],
        "inner",
        in_interval,
    ).drop("_width", "_cell")


def _cell_index_sql(micros: str) -> str:
    return f"({micros} - pmod({micros}, _width)) div _width"
