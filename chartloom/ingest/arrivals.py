"""Incremental discovery of files in a landing folder that a store has not loaded yet.

A producer can mark a folder, such as a run, as complete by writing an empty `_FINISHED` file to it. That folder is
listed once more and then skipped. All other folders are listed on every load, so late-arriving files are picked up.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.sources.buckets import BucketedTable
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.files import FINISHED_MARK, list_files
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore

LOADED_FILES = BucketedTable("loaded_files", ["file_path"], found_by=["file_path"])
FINISHED_FOLDERS = GrowingTable("finished_folders", ["file_path"])
LEDGER_TABLES = (LOADED_FILES, FINISHED_FOLDERS)

_IS_COMPLETION_MARKER = f"endswith(file_path, '/{FINISHED_MARK}')"


@dataclass(frozen=True)
class Arrivals:
    """A listing of new files and completion markers, with their file_path and size."""

    listing: DataFrame

    @classmethod
    def find(
        cls, store: TableStore, landing_dir: str, predicate: str = "true"
    ) -> "Arrivals":
        finished = (
            store.read(FINISHED_FOLDERS.name)
            if store.has(FINISHED_FOLDERS.name)
            else None
        )
        listing = list_files(store.spark, landing_dir, skipping=finished).where(
            f"{_IS_COMPLETION_MARKER} OR ({predicate})"
        )
        if store.has(LOADED_FILES.name):
            listing = materialize(
                listing.join(
                    LOADED_FILES.find(store, listing), "file_path", "left_anti"
                )
            )
        return cls(listing)

    @property
    def files(self) -> DataFrame:
        return self.listing.where(f"NOT {_IS_COMPLETION_MARKER}")

    def are_due(self, store: TableStore) -> bool:
        """Return whether a load is needed. The initial load creates the tables even if there are no files."""
        return not store.has(LOADED_FILES.name) or not self.listing.isEmpty()

    def record(self, commit: Commit, loaded: DataFrame) -> None:
        """Record files in the ledger in the same commit as their data, so that each is loaded exactly once."""
        LOADED_FILES.append(commit, loaded)
        folder_expr = f"left(file_path, length(file_path) - {len(FINISHED_MARK) + 1}) AS file_path"
        FINISHED_FOLDERS.append(
            commit, self.listing.where(_IS_COMPLETION_MARKER).selectExpr(folder_expr)
        )
