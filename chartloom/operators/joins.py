"""Lookup joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from chartloom.functions.sql import cols, literal, quoted
from chartloom.operators.ordered import HotKeys

# This many rows of ids or paths take up tens of megabytes.
MAX_BROADCAST_ROWS = 300_000
MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the row and byte limits. This scans `df`, so it should be cheap to read.

    Spark estimates a derived table's size from its large inputs. Adaptive query execution (AQE) would
    see the actual size only after the shuffle write for the other side of the join.
    """
    n_rows, n_bytes = df.selectExpr(
        "count(*)", f"sum({' + '.join(map(_estimate_bytes_sql, df.schema))})"
    ).first()
    return (
        F.broadcast(df)
        if n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES
        else df
    )


def _estimate_bytes_sql(column: StructField) -> str:
    """Return SQL that estimates a value's size in bytes. Nested values are measured as strings."""
    if isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, StringType | BinaryType
    ):
        return "8L"
    return f"8L + coalesce(octet_length(string({quoted(column.name)})), 0)"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Equi-join on `keys`, with the extra predicate `where`, in a way that lets AQE split a hot key.

    Spark splits a skewed join only if both sides come straight from a shuffle, and it skips the
    shuffle of a side that was just grouped by the same keys. Adding a hash of the keys to the join
    condition forces that shuffle. A small table is still broadcast. Join key types must match.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [f"{key} = {alias}" for key, alias in aliases.items()]
    conditions += [
        f"hash({', '.join(aliases)}) = hash({', '.join(aliases.values())})",
        f"({where})",
    ]
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` with a Bloom filter of the `key` values in `lookup_df`, without shuffling `df`.

    False positives are possible, so an exact join must follow. Each lookup key hashes to one bit, and at most
    2^18 words are broadcast regardless of the lookup table's size.
    """
    word_index = f"shiftrightunsigned(hash({key}), 14)"
    bit_mask = f"shiftleft(1L, hash({key}) & 63)"
    bloom_filter = lookup_df.groupBy(*cols(_word=word_index)).agg(
        *cols(_bits=f"bit_or({bit_mask})")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Run a `lookup_join` with hot keys salted, for skew that AQE's byte-based detection may miss.

    Rows with a hot key are salted by `row_id`, and the few matching lookup rows are replicated for every
    salt value. Rows with a null key are salted too. `df` is sampled first, so it should be cheap to read.
    """
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, how, where)
    n_salts = f"IF({hot_keys.condition}, {hot_keys.n_slices}, 1)"
    salted = df.selectExpr("*", f"int(pmod(xxhash64({row_id}), {n_salts})) AS _salt")
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how, where).drop("_salt")


def nullable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Run a left `lookup_join` on a foreign key that is often null, salting null keys by `row_id` to avoid skew."""
    salted = df.selectExpr("*", f"IF({key} IS NULL, hash({row_id}), 0) AS _salt")
    # A constant salt would be optimised into a filter and dropped from the shuffle key.
    return lookup_join(
        salted,
        lookup_df.selectExpr("*", f"int({key} IS NULL) AS _salt"),
        [key, "_salt"],
    ).drop("_salt")


def range_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    ranges: Mapping[str, tuple[str, str]],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Look up values by exact `keys` and by non-overlapping ranges, such as age or time ranges.

    `ranges` maps an expression over `df` to the lookup columns holding its inclusive lower and upper bounds.
    Adds a `matched` flag and the columns in `defaults`, using the default values for unmatched rows.
    """
    in_range = " AND ".join(
        f"{value} BETWEEN {low} AND {high}" for value, (low, high) in ranges.items()
    )
    return lookup_join(
        df,
        lookup_df.selectExpr("*", "true AS _matched"),
        keys,
        where=in_range or "true",
    ).selectExpr(
        *df.columns,
        "_matched IS NOT NULL AS matched",
        *(
            f"IF(_matched, {name}, {literal(default)}) AS {name}"
            for name, default in defaults.items()
        ),
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    unioned = dfs[0]
    for df in dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned
