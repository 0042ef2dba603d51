"""Skew-resistant running aggregates and row numbers.

A window partitioned by patient sorts all of that patient's rows in a single task. `SplitWindow`
detects hot keys from a sample and range-partitions their rows into consecutive slices of the
sort order. Each slice is a separate window partition, seeded with the totals of the preceding
slices. The sample only determines the slice boundaries: results are exact for any boundaries.
Without hot keys, the plan is a regular window.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from chartloom.functions.sql import cols, literal, is_in, record
from chartloom.sources.concurrency import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.chartloom.sliceRows"
DEFAULT_SLICE_ROWS = 10_000

# These limits bound the data collected to the driver. Slices grow past the configured size to stay within them.
CUTS_PER_SHUFFLE_PARTITION = 8
MAX_CUTS = 20_000
SAMPLES_PER_SLICE = 16
_SAMPLE_TASKS = 32


@dataclass(frozen=True)
class Aggregate:
    """A running aggregate of `value`. The frame includes the current row unless `before` is set."""

    value: str
    before: bool = False

    fold: ClassVar[str]
    merge: ClassVar[str]

    def of_group(self, sort_key: str) -> str:
        """Return SQL for this aggregate over an unsorted group whose row order is defined by `sort_key`."""
        return self.fold.format(self.value)


class Sum(Aggregate):
    """Running sum, which is 0 for an empty frame."""

    fold, merge = "sum({})", "coalesce({earlier}, 0) + coalesce({later}, 0)"


class Min(Aggregate):
    """Running minimum. Supports struct values."""

    fold, merge = "min({})", "least({earlier}, {later})"


class Max(Aggregate):
    """Running maximum. Supports struct values."""

    fold, merge = "max({})", "greatest({earlier}, {later})"


class Last(Aggregate):
    """Last non-null value."""

    fold, merge = "last({}, true)", "coalesce({later}, {earlier})"

    def of_group(self, sort_key: str) -> str:
        return (
            f"max_by({self.value}, {sort_key}) FILTER (WHERE {self.value} IS NOT NULL)"
        )


@dataclass(frozen=True)
class HotKeys:
    """Keys that would fill at least two slices if the whole table were sliced, detected from one bounded sample.

    `condition` is a predicate matching their rows. It lists the key values to allow predicate pushdown. `position` is
    the sort key expression, and `positions` holds its sorted values for the sampled hot rows, as JSON of `sql_type`.
    """

    condition: str
    position: str
    sql_type: str
    positions: Sequence[str]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> "HotKeys | None":
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        n_partitions = get_shuffle_partitions(rows)
        target_cuts = CUTS_PER_SHUFFLE_PARTITION * n_partitions
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        sort_key = _sort_key_sql([key_hash, *order_by])
        projected = rows.selectExpr(
            *keys, f"{sort_key} AS _position", "rand(1) AS _draw"
        )
        sample = (
            projected.where(f"_draw < {SAMPLES_PER_SLICE / slice_rows}")
            .repartition(min(1 + n_partitions // _SAMPLE_TASKS, _SAMPLE_TASKS), "_draw")
            .orderBy("_draw")
            # Sample enough rows for a key with a third of the data to reach the target number of cuts.
            .limit(SAMPLES_PER_SLICE * min(MAX_CUTS, 3 * target_cuts))
            .orderBy("_position")
            .selectExpr(
                *keys, "_position.by0 AS _key_hash", "to_json(_position) AS _position"
            )
            .collect()
        )
        key_counts = Counter(row["_key_hash"] for row in sample)
        samples_per_slice = max(SAMPLES_PER_SLICE, len(sample) // target_cuts)
        if not (
            hot_rows := [
                row
                for row in sample
                if key_counts[row["_key_hash"]] >= 2 * samples_per_slice
            ]
        ):
            return None
        pushdown_keys = [
            key
            for key in keys
            if isinstance(projected.schema[key].dataType, StringType | IntegralType)
        ]
        condition = " AND ".join(
            [
                *(_null_safe_in_sql(key, key, hot_rows) for key in pushdown_keys),
                _null_safe_in_sql(key_hash, "_key_hash", hot_rows),
            ]
        )
        sql_type = projected.schema["_position"].dataType.simpleString()
        return cls(
            f"({condition})",
            f"cast({sort_key} AS {sql_type})",
            sql_type,
            [row["_position"] for row in hot_rows],
        )

    @property
    def n_slices(self) -> int:
        return len(self.positions) // SAMPLES_PER_SLICE


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by `keys` and sorted by the `order` expressions, ascending with nulls first.

    Rows with equal sort keys share a slice, so `order` should end with a row id as a tiebreaker.
    `has_large_ties` indicates that tied rows exceed the slice size and should be pre-aggregated.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: str | None = None
    position: str | None = None
    cut_levels: Sequence[str] = ()
    has_large_ties: bool = False

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SplitWindow":
        """Choose slice boundaries by sampling `rows`, which may be a cheaper upstream version of the window's input."""
        if not (hot_keys := HotKeys.find(rows, keys, order_by)):
            return cls(keys, order_by)
        # Arrange the boundaries as binary search tree levels: the median, then the median of each half, and so on.
        levels = [
            [
                hot_keys.positions[len(hot_keys.positions) * i // 2**level]
                for i in range(1, 2**level, 2)
            ]
            for level in range(1, hot_keys.n_slices.bit_length())
        ]
        return cls(
            keys,
            order_by,
            hot_keys.condition,
            hot_keys.position,
            [
                f"from_json({literal('[' + ','.join(boundaries) + ']')}, 'array<{hot_keys.sql_type}>')"
                for boundaries in levels
            ],
            has_large_ties=len(set().union(*levels)) < sum(map(len, levels)),
        )

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add a `_slice` index, which is 0 unless the key is hot. Each boundary level is one binary search step."""
        rows = rows.selectExpr(
            "*", f"IF({self.is_hot}, {self.position}, NULL) AS _position", "0 AS _slice"
        )
        for boundaries in self.cut_levels:
            rows = rows.withColumn(
                "_slice",
                F.expr(
                    f"2 * _slice + IF(_position >= get({boundaries}, _slice), 1, 0)"
                ),
            )
        return rows.drop("_position")

    def running(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add one column per aggregate. Rows with hot keys are read twice, so `rows` must be deterministic."""

        def build_window_sql(
            aggregate: Aggregate, partition_keys: Sequence[str]
        ) -> str:
            return f"{aggregate.fold.format(aggregate.value)} {_over_clause(partition_keys, self.order, aggregate.before)}"

        if not self.is_hot:
            running_exprs = {
                name: aggregate.merge.format(
                    earlier="NULL", later=build_window_sql(aggregate, self.keys)
                )
                for name, aggregate in aggregates.items()
            }
            return rows.select("*", *cols(**running_exprs))

        sliced = self.with_slices(rows)
        join_condition = " AND ".join(
            f"{key} <=> _carry_{key}" for key in [*self.keys, "_slice"]
        )
        running_exprs = {
            name: aggregate.merge.format(
                earlier=f"_before_{name}",
                later=build_window_sql(aggregate, [*self.keys, "_slice"]),
            )
            for name, aggregate in aggregates.items()
        }
        # Safe to broadcast: one row per slice of a hot key, at most a few times MAX_CUTS regardless of data size.
        prefix_aggregates = F.broadcast(self._carries(sliced, aggregates))
        return sliced.join(prefix_aggregates, F.expr(join_condition), "left").select(
            *rows.columns, *cols(**running_exprs)
        )

    def _carries(
        self, sliced: DataFrame, aggregates: dict[str, Aggregate]
    ) -> DataFrame:
        """For each slice of a hot key, compute the aggregates over that key's preceding slices."""
        totals = {
            f"_total_{name}": aggregate.of_group(_sort_key_sql(self.order))
            for name, aggregate in aggregates.items()
        }
        over_preceding = _over_clause(self.keys, ["_slice"], before=True)
        return (
            sliced.where(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(*cols(**totals))
            .selectExpr(
                *(f"{key} AS _carry_{key}" for key in [*self.keys, "_slice"]),
                *(
                    f"{aggregate.fold.format(f'_total_{name}')} {over_preceding} AS _before_{name}"
                    for name, aggregate in aggregates.items()
                ),
            )
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates per key, e.g. `running(lines, ["patient_id"], ["day", "id"], spent=Sum("cost"))`."""
    return SplitWindow.fit(rows, keys, order_by).running(rows, **aggregates)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number per key, or across the whole table if `keys` is empty."""
    return running(rows, keys, order_by, **{output_col: Sum("1")})


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key. `order_by` may use DESC and NULLS LAST.

    Spark also applies a `row_number` limit before the shuffle, so hot keys are cheap.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        rows.selectExpr("*", f"{rank} AS _rank")
        .where(f"_rank <= {limit}")
        .drop("_rank")
    )


def _over_clause(
    partition_keys: Sequence[str], order_by: Sequence[str], before: bool
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    frame_end = "1 PRECEDING" if before else "CURRENT ROW"
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return record(
        **{f"by{index}": expression for index, expression in enumerate(order_by)}
    )


def _null_safe_in_sql(expression: str, column: str, sample: Sequence[Row]) -> str:
    values = {row[column] for row in sample}
    in_clause = is_in(expression, sorted(values - {None}))
    return f"({expression} IS NULL OR {in_clause})" if None in values else in_clause
