"""Append tables that write a new folder per batch, and the compaction that merges those folders.

Compaction reads the selected folders, drops superseded rows, and writes the rest as one folder per partition. It is
a regular atomic commit, so readers see either the old or the new table, even after a crash. A folder is skipped while
it is larger than all smaller folders in its partition combined. This keeps both the number of folders per partition
and write amplification logarithmic.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from chartloom.functions.sql import MAX_LISTED, is_in_for_scan
from chartloom.operators.joins import broadcast_if_few, lookup_join
from chartloom.operators.ordered import top_per_key
from chartloom.sources.filesystem import Folder
from chartloom.sources.store import Commit, Output, TableStore

COMPACTION_INTERVAL_BATCHES = 10
# Folders up to this size are cheaper to rewrite than to keep separate.
SMALL_FOLDER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class GrowingTable:
    """A table whose files are sorted by `key` and use small pages, so key filters can skip most pages.

    If `best_first` is set, rows are deduplicated by partition and key, keeping the first in that sort order. Each
    append must then contain at most one row per key.
    """

    name: str
    key: Sequence[str]
    partition: str | None = None
    best_first: Sequence[str] = ()
    page_rows: int = 2000

    _writer_options: ClassVar[Mapping[str, str]] = {}

    def append(self, commit: Commit, rows: DataFrame) -> None:
        commit.append(self.name, self._arranged(rows))

    def find(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return stored rows matching `keys` on the first key column, reading only the partitions in `keys`.

        Up to `MAX_LISTED` values are pushed down as a scan filter; larger sets use a semi join. `keys` is evaluated
        several times.
        """
        return self._with_values(store, keys, self.key[0])

    def current(
        self, store: TableStore, partitions: Iterable | None = None
    ) -> DataFrame:
        """Return the current rows in `partitions` (default: all). Only multi-folder partitions are deduplicated."""
        folders_by_partition = _group_by_partition(store.folders(self.name, partitions))
        fragmented = {
            partition: folders
            for partition, folders in folders_by_partition.items()
            if len(folders) > 1
        }
        compacted_rows = store.read_folders(
            self.name,
            [
                folders[0]
                for folders in folders_by_partition.values()
                if len(folders) == 1
            ],
        )
        return (
            compacted_rows.unionByName(self._folded(store, fragmented))
            if fragmented
            else compacted_rows
        )

    def compact(self, store: TableStore, whole: bool = False) -> None:
        """Compact eligible folders, or all folders if `whole` is set. Readers then need no earlier commits."""
        selected_folders = _group_by_partition(folders := store.folders(self.name))
        if not whole:
            sizes = {
                partition: self._sizes(store, group)
                for partition, group in selected_folders.items()
                if len(group) > 1
            }
            selected_folders = {
                partition: select_folders_to_compact(group)
                for partition, group in sizes.items()
            }
        unchanged_folders = sorted(set(folders).difference(*selected_folders.values()))
        with store.commit() as commit:
            commit.replace(
                self.name,
                self._ranged(self._folded(store, selected_folders)),
                keeping=unchanged_folders,
            )

    def is_outgrown(self, store: TableStore) -> bool:
        """Return whether the table needs compaction ahead of schedule."""
        return False

    @property
    def _partition_by(self) -> list[str]:
        return [self.partition] if self.partition else []

    @property
    def _order(self) -> list[str]:
        return [*self._partition_by, *self.key]

    def _with_values(
        self, store: TableStore, keys: DataFrame, column: str
    ) -> DataFrame:
        distinct_keys = keys.select(self.partition, column).distinct()
        if len(collected_keys := distinct_keys.take(MAX_LISTED + 1)) <= MAX_LISTED:
            return store.read(self.name, {key[0] for key in collected_keys}).where(
                is_in_for_scan(column, {key[1] for key in collected_keys})
            )
        rows = store.read(
            self.name,
            [key[0] for key in keys.select(self.partition).distinct().collect()],
        )
        return lookup_join(
            rows, broadcast_if_few(distinct_keys.select(column)), [column], "left_semi"
        )

    def _folded(
        self, store: TableStore, folders_by_partition: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Read the given folders, deduplicating by partition and key if `best_first` is set."""
        rows = store.read_folders(
            self.name,
            [folder for group in folders_by_partition.values() for folder in group],
        )
        return (
            top_per_key(rows, [*self._partition_by, *self.key], self.best_first)
            if self.best_first
            else rows
        )

    def _arranged(self, rows: DataFrame) -> Output:
        return self._sorted(rows.hint("rebalance", *self._partition_by))

    def _ranged(self, rows: DataFrame) -> Output:
        """Like `_arranged`, but range-partition so that files have disjoint key ranges. Requires a sampling pass."""
        return self._sorted(rows.repartitionByRange(*self._order))

    def _sorted(self, rows: DataFrame) -> Output:
        options = {
            "parquet.page.row.count.limit": str(self.page_rows),
            **self._writer_options,
        }
        return Output(
            rows.sortWithinPartitions(*self._order),
            self._partition_by,
            writer_options=options,
        )

    def _sizes(self, store: TableStore, folders: Iterable[str]) -> dict[str, int]:
        table_folder = Folder(store.spark, f"{store.path}/{self.name}")
        return {folder: table_folder.size(folder) for folder in folders}


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the folders to merge within one partition, given their sizes in bytes."""
    folders = sorted(sizes, key=sizes.get)
    while folders and sizes[folders[-1]] > max(
        SMALL_FOLDER_BYTES, sum(map(sizes.get, folders[:-1]))
    ):
        folders.pop()
    return folders if len(folders) > 1 else []


def compact_if_due(
    store: TableStore, tables: Iterable[GrowingTable], batches_done: int
) -> None:
    """Compact tables in order every `COMPACTION_INTERVAL_BATCHES` batches, or if outgrown. Call after each batch."""
    for table in tables:
        if store.has(table.name) and (
            batches_done % COMPACTION_INTERVAL_BATCHES == 0 or table.is_outgrown(store)
        ):
            table.compact(store)


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[folder.partition("/")[2].partition("=")[2]].append(folder)
    return groups
