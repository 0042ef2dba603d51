"""Deduplicate wide rows to the latest record per key without shuffling them.

The latest records are selected from a narrow projection of key, timestamp, content digest and row locator. Their
locators are packed into bitmasks that filter a second scan. Only rows with equal timestamps and different content
are fetched in full for comparison.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.sql import cols
from chartloom.functions.times import END_OF_TIME
from chartloom.operators.joins import broadcast_if_few, lookup_join, union_all
from chartloom.operators.ordered import with_row_number, top_per_key
from chartloom.sources.concurrency import run_concurrently
from chartloom.sources.scratch import materialize

# A row's physical location in a Parquet scan. Filtering on `file_key` prunes whole files.
LOCATOR_COLUMNS = {
    "file_key": "xxhash64(_metadata.file_path)",
    "row_no": "_metadata.row_index",
}
# Each mask covers 64 rows. This many take up tens of megabytes; larger sets are broadcast in batches.
MASKS_AT_ONCE = 1_000_000

_MASK_KEYS = ["file_key", "mask_no"]


def get_latest_by_locator(
    scan: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    time: str,
    content: str,
) -> DataFrame:
    """Return the parsed row with the latest `time` per key. Nulls rank oldest, and the greatest `content` breaks ties.

    `scan` must include `LOCATOR_COLUMNS`. `parse` must preserve its columns and add the time and non-null keys.
    """
    time_micros = f"coalesce(unix_micros({time}), {-END_OF_TIME})"
    hashes = cols(
        key_hash=f"xxhash64({', '.join(keys)})", digest=f"xxhash64({content})"
    )
    narrow = materialize(
        parse(scan).select(*keys, *LOCATOR_COLUMNS, *cols(at=time_micros), *hashes)
    )
    duplicate_hashes = broadcast_if_few(
        materialize(narrow.groupBy("key_hash").count().where("count > 1"))
    )
    unique, duplicates = (
        lookup_join(narrow, duplicate_hashes, ["key_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    agg_exprs = cols(
        last="max(struct(at, digest, file_key, row_no))",
        first="min(struct(-at, digest))",
    )
    latest = materialize(
        duplicates.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, "last.*", "first.digest AS other_digest")
    )
    tied = lookup_join(
        duplicates,
        latest.where("digest != other_digest").select(*keys, "at"),
        [*keys, "at"],
        "left_semi",
    )
    mask_sources = [
        (unique, "wins"),
        (latest.where("digest = other_digest"), "wins"),
        (tied, "ties"),
    ]
    row_bits = [
        df.selectExpr(
            "file_key",
            "row_no div 64 AS mask_no",
            f"shiftleft(1L, int(row_no % 64)) AS {mask_col}",
        )
        for df, mask_col in mask_sources
    ]
    masks = materialize(
        union_all(row_bits)
        .groupBy(_MASK_KEYS)
        .agg(*cols(wins="bit_or(wins)", ties="bit_or(ties)"))
    )
    tied_records = parse(_fetch_rows_by_bitmask(scan, masks, "ties"))
    return parse(_fetch_rows_by_bitmask(scan, masks, "wins")).unionByName(
        top_per_key(tied_records, keys, [f"{content} DESC"])
    )


def _fetch_rows_by_bitmask(
    scan: DataFrame, masks: DataFrame, mask_col: str
) -> DataFrame:
    """Return the rows whose bit is set in `mask_col`. Each batch of masks scans only its own range of files."""

    def fetch_batch(
        batch_masks: DataFrame, min_file_key: int, max_file_key: int
    ) -> DataFrame:
        pruned = scan.where(
            F.col("file_key").between(min_file_key, max_file_key)
        ).selectExpr("*", "row_no div 64 AS mask_no")
        return (
            pruned.join(F.broadcast(batch_masks), _MASK_KEYS)
            .where("getbit(bits, int(row_no % 64)) = 1")
            .select(scan.columns)
        )

    masks = masks.where(f"{mask_col} IS NOT NULL").select(
        *_MASK_KEYS, *cols(bits=mask_col)
    )
    range_exprs = ["min(file_key)", "max(file_key)"]
    n_masks, *file_key_range = masks.selectExpr("count(*)", *range_exprs).first()
    if n_masks <= MASKS_AT_ONCE:
        return fetch_batch(masks, *file_key_range)
    batched_masks = materialize(
        with_row_number(masks, [], _MASK_KEYS, "place").selectExpr(
            "*", f"(place - 1) div {MASKS_AT_ONCE} AS turn"
        )
    )

    def materialize_batch(batch_id: int, *file_key_range: int) -> DataFrame:
        return materialize(
            fetch_batch(
                batched_masks.where(f"turn = {batch_id}").select(masks.columns),
                *file_key_range,
            )
        )

    batches = batched_masks.groupBy("turn").agg(*map(F.expr, range_exprs)).collect()
    return union_all(
        run_concurrently(
            scan.sparkSession, [partial(materialize_batch, *batch) for batch in batches]
        )
    )
