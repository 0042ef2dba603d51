"""Parallel reader for large CSV files with multiline quoted values.

Spark reads such a file in a single task, because a split cannot tell whether it starts inside quotes. However, any
run of lines can be summarized by two flags: whether it ends inside quotes when it starts outside them (`opens`), and
when it starts inside them (`stays`). The first pass computes these flags per split, and a window over each file's
splits derives their initial quote states. The second pass assembles lines into records within each split, so only
partial records at split boundaries are merged across splits. A quote opens a value only at the start of a field, so
a stray quote, as in `5" nail`, does not affect the state.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.sql import cols, literal
from chartloom.operators.joins import broadcast_if_few, union_all
from chartloom.sources.scratch import materialize

_UNCLOSED_QUOTED_VALUE = r'"(?:[^"]++|"")*+'
_ENDS_WITHIN_QUOTES = literal(
    rf'\A(?:(?:{_UNCLOSED_QUOTED_VALUE}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_VALUE}\z'
)
_TOGGLES_QUOTE_STATE = "opens AND NOT stays"
_SPLIT_KEY = ["file_path", "block"]


def read_split_csv(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    line_end: str = "\n",
    **options: str,
) -> DataFrame:
    """Read RFC 4180 files with a header, returning the columns of `schema` followed by `unparsed` and `file_path`.

    `unparsed` holds the raw record if it does not match the schema, and is null otherwise. `options` are passed to
    `from_csv`. Raises `ValueError` if a header's column names or order differ from the schema.
    """
    records_df = read_records(spark, pattern, line_end)
    expected_header = literal(",".join(schema.names).lower())
    if (
        mismatch := records_df.where(
            f"is_first AND lower(replace(text, '\"')) != {expected_header}"
        )
        .select("file_path")
        .first()
    ):
        raise ValueError(
            f"the header of {mismatch.file_path} does not conform to the schema"
        )
    schema_ddl = f"{schema.toDDL()}, unparsed string"
    parsed_col = F.from_csv(
        "text",
        schema_ddl,
        {**options, "escape": '"', "columnNameOfCorruptRecord": "unparsed"},
    )
    return (
        records_df.where("NOT is_first")
        .select(parsed_col.alias("row"), "file_path")
        .select("row.*", "file_path")
    )


def read_records(spark: SparkSession, pattern: str, line_end: str = "\n") -> DataFrame:
    """Return the `file_path` and `text` of each non-empty record, with `is_first` marking the first in each file.

    An unclosed quote turns the rest of its file into a single record.
    """
    lines_df = spark.read.text(
        pattern, lineSep=line_end, recursiveFileLookup=True
    ).select(
        *cols(
            file_path="_metadata.file_path",
            block="_metadata.file_block_start",
            position="monotonically_increasing_id()",
            text="value",
            opens=f"contains(value, '\"') AND value RLIKE {_ENDS_WITHIN_QUOTES}",
            stays=f"NOT contains(value, '\"') OR concat('\"', value) RLIKE {_ENDS_WITHIN_QUOTES}",
        )
    )
    with_split_state_df = lines_df.join(
        broadcast_if_few(materialize(_compute_split_states(lines_df))), _SPLIT_KEY
    )
    split_window = _cumulative_window("file_path, block", "position")
    flagged_df = _with_quote_state(
        with_split_state_df, "file_path, block", "position", "split_continues"
    ).select(
        *_SPLIT_KEY,
        "position",
        "text",
        "continues",
        *cols(
            goes_on="IF(continues, stays, opens)",
            start=f"max(IF(continues, NULL, position)) {split_window}",
            is_first=f"opens_file AND text != '' AND count_if(text != '') {split_window} = 1",
        ),
    )
    single_line_df, fragments_df = _separate_complete_and_partial(
        materialize(flagged_df)
    )
    within_split_df, boundary_df = _separate_complete_and_partial(
        _joined(fragments_df, [*_SPLIT_KEY, "start"], "position", line_end)
    )
    boundary_df = boundary_df.selectExpr(
        "*",
        f"count_if(NOT continues) {_cumulative_window('file_path', 'block, start')} AS record",
    )
    cross_split_df = _joined(boundary_df, ["file_path", "record"], "block", line_end)
    return (
        union_all([single_line_df, within_split_df, cross_split_df])
        .where("text != ''")
        .select("file_path", "text", "is_first")
    )


def _compute_split_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and whether it contains its file's first non-empty line."""
    summary_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *cols(
            settled="max(struct(position, opens)) FILTER (WHERE opens = stays)",
            flips=f"collect_list(position) FILTER (WHERE {_TOGGLES_QUOTE_STATE})",
            has_text="bool_or(text != '')",
        )
    )
    is_toggled_expr = (
        "(size(filter(flips, place -> place > coalesce(settled.position, -1))) % 2 = 1)"
    )
    splits_df = summary_df.select(
        *_SPLIT_KEY,
        *cols(
            opens=f"coalesce(settled.opens, false) != {is_toggled_expr}",
            stays=f"coalesce(settled.opens, true) != {is_toggled_expr}",
            opens_file=f"has_text AND count_if(has_text) {_cumulative_window('file_path', 'block')} = 1",
        ),
    )
    states_df = _with_quote_state(splits_df, "file_path", "block", "false")
    return states_df.selectExpr(
        *_SPLIT_KEY, "opens_file", "continues AS split_continues"
    )


def _with_quote_state(
    segments_df: DataFrame, partition_by: str, order_by: str, initial_state_expr: str
) -> DataFrame:
    """Add a `continues` column indicating whether each segment (a line or split) starts inside a quoted value.

    The last preceding segment whose end state is independent of its start state resets the quote state. Each toggle
    after that inverts it.
    """
    toggle_counts_df = segments_df.selectExpr(
        "*",
        f"count_if({_TOGGLES_QUOTE_STATE}) {_cumulative_window(partition_by, order_by)} AS flips",
    )
    last_reset_expr = f"last(IF(opens = stays, int(opens) - flips, NULL), true) {_cumulative_window(partition_by, order_by, '1 PRECEDING')}"
    state_expr = f"coalesce({last_reset_expr}, int({initial_state_expr})) + flips - int({_TOGGLES_QUOTE_STATE})"
    return toggle_counts_df.selectExpr("*", f"pmod({state_expr}, 2) = 1 AS continues")


def _separate_complete_and_partial(
    segments_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    return segments_df.where("NOT (continues OR goes_on)"), segments_df.where(
        "continues OR goes_on"
    )


def _joined(
    fragments_df: DataFrame, keys: list[str], order_by: str, line_end: str
) -> DataFrame:
    return fragments_df.groupBy(*keys).agg(
        *cols(
            text=f"array_join(sort_array(collect_list(struct({order_by}, text))).text, {literal(line_end)})",
            continues="bool_and(continues)",
            goes_on="bool_and(goes_on)",
            is_first="bool_or(is_first)",
        )
    )


def _cumulative_window(
    partition_by: str, order_by: str, frame_end: str = "CURRENT ROW"
) -> str:
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
