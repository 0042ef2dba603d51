"""Output layouts: partitioning, sort order, file format and compression."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from chartloom.sources.concurrency import get_shuffle_partitions
from chartloom.sources.store import Output

GRAINS = ("day", "month", "year")
# Records span decades. Monthly partitions prune well and still produce reasonably sized files.
DEFAULT_GRAIN = "month"
# AQE coalesces partitions by size, ignoring the cost of one file per date, so skip it at or below this task count.
_FEW_WRITERS = 32
_LINES_PER_GZIP_FILE = 250_000


def clustered_parquet(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> Output:
    """Build a Parquet output with a small number of sorted files per partition.

    Unlike `repartition`, rebalancing splits a skewed partition across several tasks.
    """
    clustered_df = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    return Output(clustered_df, partition_by)


def partition_by_date(
    df: DataFrame, time_col: str, grain: str, cluster_by: Sequence[str]
) -> Output:
    """Partition by `partition_<grain>`, the date of `time_col` truncated to the day, month or year.

    Files within a partition hold consecutive ranges of `cluster_by`, so a filter on its first column skips all but
    one or two files. A patient's rows can span consecutive files, ordered by code and then by time. Spark samples
    the input to choose range boundaries, so materialize it first if it is expensive to compute.
    """
    if grain not in GRAINS:
        raise ValueError(f"the grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    sort_by = [f"partition_{grain}", *cluster_by, time_col]
    dated_df = df.selectExpr(
        "*", f"date(date_trunc('{grain}', {time_col})) AS {sort_by[0]}"
    )
    num_partitions = get_shuffle_partitions(df)
    partitioned_df = (
        dated_df.repartitionByRange(num_partitions, *sort_by)
        if num_partitions <= _FEW_WRITERS
        else dated_df.repartitionByRange(*sort_by)
    )
    return Output(partitioned_df.sortWithinPartitions(*sort_by), sort_by[:1])


def text_lines(
    df: DataFrame, line_expr: str, partition_by: Sequence[str] = ()
) -> Output:
    """Build a text output with one line per row, preserving row order. JSON lines produce NDJSON."""
    return Output(
        df.selectExpr(f"{line_expr} AS value", *partition_by), partition_by, "text"
    )


def with_compression(output: Output, compression: str) -> Output:
    """Set the compression of a text output to "gzip" or "none".

    Gzip is not splittable, so records per file are capped unless the output sets its own `maxRecordsPerFile`.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"the compression must be gzip or none, not {compression!r}")
    default_options = (
        {"maxRecordsPerFile": str(_LINES_PER_GZIP_FILE)}
        if compression == "gzip"
        else {}
    )
    return replace(
        output,
        writer_options=default_options
        | output.writer_options
        | {"compression": compression},
    )


def zstd_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> Output:
    """Build a Parquet output with Zstandard, which halves the size of hexadecimal IDs that Snappy cannot compress."""
    return Output(df, partition_by, writer_options={"compression": "zstd"})


def text_shards(
    df: DataFrame, line_expr: str, shard_by: Sequence[str], sort_by: Sequence[str]
) -> Output:
    """Build `text_lines` with exactly one file per shard, for indexing. A shard must not span Spark partitions."""
    sorted_output = text_lines(
        df.sortWithinPartitions(*shard_by, *sort_by), line_expr, shard_by
    )
    return replace(sorted_output, writer_options={"maxRecordsPerFile": "0"})


def json_files(
    lines_df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    compression: str = "none",
) -> Output:
    """Build an output with one sorted `*.json` or `*.json.gz` file per directory from the JSON `line` column.

    All rows for a directory must be in one Spark partition. Only the CSV writer supports a custom file extension, so
    it is used with separator, quote and escape characters that never occur in JSON, which leaves lines unchanged.
    """
    passthrough_options = {
        "sep": "\x01",
        "quote": "\x02",
        "escape": "\x02",
        "extension": "json",
    }
    sorted_df = lines_df.sortWithinPartitions(*partition_by, *sort_by).selectExpr(
        "line AS value", *partition_by
    )
    return Output(
        sorted_df,
        partition_by,
        "csv",
        passthrough_options,
        {"maxRecordsPerFile": "0", "compression": compression},
    )


def ndjson_from_fragments(
    fragments_df: DataFrame,
    keys: Sequence[str],
    sort_by: Sequence[str],
    is_first_expr: str,
) -> Output:
    """Build an NDJSON output with one line per key from `text` fragments, which must be split between JSON tokens.

    A full line is never held in memory. The writer streams the sorted fragments separated by spaces, and a
    fragment matching `is_first_expr` is prefixed with a newline unless it is the first in its file.
    """
    sorted_df = fragments_df.repartition(*keys).sortWithinPartitions(*keys, *sort_by)
    indexed_df = sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() % {2**33} AS _in_task"
    )
    output = text_lines(
        indexed_df, rf"IF({is_first_expr} AND _in_task > 0, concat('\n', text), text)"
    )
    return replace(output, writer_options={"lineSep": " ", "maxRecordsPerFile": "0"})


def csv_files(df: DataFrame) -> Output:
    """Build an RFC 4180 CSV output with a header, preserving line breaks, surrounding whitespace and microseconds."""
    options = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return Output(df, format="csv", options=options)
