"""Hash-bucketed tables that support lookups and upserts by key without a full scan or rewrite.

Rows are bucketed by the leading bits of their key hash and sorted by that hash. A lookup reads only the buckets for
its keys. Within those, Parquet Bloom filters skip row groups that lack a key, and the page index locates the small
page that contains it. A bucket's ID is 2^bits plus its hash prefix, so the folder name encodes the bucket count.
The table is rebucketed whenever its buckets grow too large.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.sql import cols
from chartloom.operators.joins import MAX_BROADCAST_ROWS
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.store import Commit, TableStore

MIN_BITS, MAX_BITS = 4, 16
BUCKET_BYTES = 256 * 2**20
_MAX_FILES_PER_BUCKET = 8

# A lookup reads a row group's entire Bloom filter and page index, plus its entire dictionary if enabled.
_POINT_LOOKUP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.bloom.filter.enabled#key_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**18),
    "parquet.bloom.filter.candidates.number#key_hash": "9",
}


@dataclass(frozen=True, kw_only=True)
class BucketedTable(GrowingTable):
    """A table bucketed by the lookup columns `found_by`, a subset of `key`. Adds `key_hash` and `bucket` columns."""

    found_by: Sequence[str]
    partition: str = "bucket"

    _order = ("bucket", "key_hash")
    _writer_options = _POINT_LOOKUP_OPTIONS

    def append(self, commit: Commit, rows: DataFrame) -> None:
        super().append(commit, self._placed(rows, self._bits(commit.store)))

    def find(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return all stored rows matching `keys`, plus rare false positives from hash collisions."""
        return self._with_values(
            store, self._placed(keys, self._bits(store)), "key_hash"
        )

    def merge(self, commit: Commit, rows: DataFrame, removes: str = "false") -> None:
        """Upsert `rows` by `found_by`, treating rows that match the `removes` predicate as deletes.

        Null keys never match, and columns missing from either side are filled with nulls. Only affected buckets are
        rewritten, unless the table needs rebucketing. If the keys are small enough to broadcast, stored rows are not
        shuffled, except to compact buckets with too many files. `rows` is evaluated several times.
        """
        store = commit.store
        bits = self._wanted_bits(commit.store)
        source = self._placed(rows, bits)
        upserts = source.where(f"NOT ({removes})")
        keys = source.select(*self.found_by)
        if not store.has(self.name):
            commit.replace(self.name, self._arranged(upserts))
        elif bits != self._bits(store):
            unchanged_rows = self._placed(store.read(self.name), bits).join(
                keys, keys.columns, "left_anti"
            )
            commit.replace(
                self.name,
                self._arranged(
                    unchanged_rows.unionByName(upserts, allowMissingColumns=True)
                ),
            )
        else:
            counts_by_bucket = dict(source.groupBy("bucket").count().collect())
            target = store.read(self.name, counts_by_bucket)
            can_broadcast = sum(counts_by_bucket.values()) <= MAX_BROADCAST_ROWS
            unchanged_rows = target.join(
                F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_anti"
            )
            if can_broadcast and len(target.inputFiles()) < _MAX_FILES_PER_BUCKET * len(
                counts_by_bucket
            ):
                merged = unchanged_rows.unionByName(
                    upserts.hint("rebalance", "bucket"), allowMissingColumns=True
                )
                output = self._sorted(merged.coalesce(len(counts_by_bucket)))
            else:
                output = self._arranged(
                    unchanged_rows.unionByName(upserts, allowMissingColumns=True)
                )
            unchanged_folders = set(store.folders(self.name)) - set(
                store.folders(self.name, counts_by_bucket)
            )
            commit.replace(self.name, output, keeping=sorted(unchanged_folders))

    def compact(self, store: TableStore, whole: bool = False) -> None:
        if self.is_outgrown(store):
            rows = self._folded(store, {"": store.folders(self.name)})
            store.replace(
                self.name, self._ranged(self._placed(rows, self._wanted_bits(store)))
            )
        else:
            super().compact(store, whole)

    def is_outgrown(self, store: TableStore) -> bool:
        return self._wanted_bits(store) != self._bits(store)

    def _placed(self, rows: DataFrame, bits: int) -> DataFrame:
        if not bits:
            raise ValueError(
                f"the table {self.name!r} has no buckets; compact it first"
            )
        key_hash = f"xxhash64({', '.join(self.found_by)})"
        bucket = f"int({2**bits} + shiftrightunsigned({key_hash}, {64 - bits}))"
        return rows.drop("key_hash", "bucket").select(
            "*", *cols(key_hash=key_hash, bucket=bucket)
        )

    def _bits(self, store: TableStore) -> int:
        """Return the number of hash bits used by the stored buckets, or 0 if the table was written unbucketed."""
        if not (folders := store.folders(self.name)):
            return MIN_BITS
        bucket_match = re.search(r"/bucket=(\d+)$", folders[0])
        return int(bucket_match[1]).bit_length() - 1 if bucket_match else 0

    def _wanted_bits(self, store: TableStore) -> int:
        """Estimate the target number of hash bits from the smaller of two buckets, since hashing fills them evenly."""
        bits = self._bits(store)
        sampled_folders = (
            store.folders(self.name, [bucket]) for bucket in (2**bits, 2**bits + 1)
        )
        bucket_bytes = min(
            sum(self._sizes(store, folders).values()) for folders in sampled_folders
        )
        return min(
            max(bits + (bucket_bytes // BUCKET_BYTES).bit_length(), MIN_BITS), MAX_BITS
        )
