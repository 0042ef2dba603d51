"""Grouped operations that never collect a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import SplitWindow, Sum


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, e.g. `median=0.5`. Keys and values must be non-null.

    Ranks the values instead of using Spark's `percentile`, which holds all distinct values of a group in memory.
    """
    value_counts = df.groupBy(*keys, value_col).agg(*cols(_copies="count(*)"))
    ranked = SplitWindow.fit(df, keys, [value_col]).running(
        value_counts, _below=Sum("_copies", before=True)
    )
    max_ranks = value_counts.groupBy(*keys).agg(*cols(_last_rank="sum(_copies) - 1"))

    def build_quantile_sql(quantile: float) -> str:
        rank = f"({literal(quantile)} * _last_rank)"
        lower, upper = (
            f"max({value_col}) FILTER (WHERE _below <= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max({rank} % 1) * ({upper} - {lower})"

    quantile_exprs = {
        name: build_quantile_sql(quantile) for name, quantile in quantiles.items()
    }
    return (
        lookup_join(ranked, max_ranks, keys, "inner")
        .groupBy(*keys)
        .agg(*cols(**quantile_exprs))
    )


def paginate(
    df: DataFrame, keys: Sequence[str], item_col: str, page_size: int
) -> DataFrame:
    """Hash each key's distinct `item_col` values into pages of about `page_size`, regardless of group size.

    Returns one row per key and 1-based `page`, with the sorted `items` and the key's `total` and `pages` counts.
    """
    group_sizes = df.groupBy(*keys).agg(
        *cols(total="count(*)", pages=f"ceil(count(*) / {page_size})")
    )
    return (
        lookup_join(df, group_sizes, keys, "inner")
        .groupBy(
            *keys,
            "total",
            "pages",
            *cols(page=f"1 + pmod(xxhash64({item_col}), pages)"),
        )
        .agg(*cols(items=f"sort_array(collect_list({item_col}))"))
    )
