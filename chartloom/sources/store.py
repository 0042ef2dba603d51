"""Versioned table store that publishes a job's output tables atomically.

Spark's overwrite mode deletes the old table before the new one exists, and its append mode
duplicates rows when a job is rerun. Here every write goes to a new directory,
`<table>/version=<id>/`, and a small JSON manifest per commit then lists the directories added to
each table. Nothing is ever deleted, so a failed job leaves the previous tables readable and
earlier versions stay available.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, StructType

from chartloom.functions.sql import quoted
from chartloom.sources.concurrency import run_concurrently
from chartloom.sources.filesystem import Folder
from chartloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# A running stream caches only its latest commits. Compaction ensures that older ones are not needed.
_CACHED_COMMITS = 100


@dataclass(frozen=True)
class Output:
    """A DataFrame and its writer arguments. `options` are also used when reading the data back."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    writer_options: dict[str, str] = field(default_factory=dict)

    @property
    def has_plain_partitions(self) -> bool:
        """Whether the partition key is a single date or integer column, so partitions can be read individually."""
        return [self.rows.schema[name].dataType for name in self.partition_by] in (
            [DateType()],
            [IntegerType()],
        )


class Commit:
    """A set of writes to publish atomically. A plain DataFrame is saved as Parquet."""

    def __init__(self, store: "TableStore"):
        self.store = store
        self.version = store.version + 1
        self.folder = f"version=v{self.version:06d}-{uuid.uuid4().hex[:8]}"
        self.saves: dict[str, Callable[[], dict]] = {}

    def asset_path(self, name: str) -> str:
        """Return the path for saving a non-table artifact, such as a model, under this commit's version."""
        return f"{self.store.path}/{name}/{self.folder}"

    def replace(
        self, name: str, output: Output | DataFrame, keeping: Sequence[str] = ()
    ) -> None:
        """Create the table or overwrite its schema and data, retaining the directories listed in `keeping`."""
        self._add(name, output, None, keeping)

    def append(self, name: str, output: Output | DataFrame) -> None:
        """Append rows to the table, creating it if needed."""
        self._add(name, output, self.store.version if self.store.has(name) else None)

    def written(self, name: str) -> DataFrame:
        """Eagerly write a table's new rows and read them back, so that other tables can be derived from them."""
        metadata = self.saves[name]()
        self.saves[name] = lambda: metadata
        return _load(self.store, name, metadata, metadata["folders"])

    def _add(
        self,
        name: str,
        output: Output | DataFrame,
        base_version: int | None,
        keeping: Sequence[str] = (),
    ) -> None:
        if name in self.saves:
            raise ValueError(f"table {name!r} is written twice in one commit")
        output = output if isinstance(output, Output) else Output(output)
        self.saves[name] = partial(self._save, name, output, base_version, keeping)

    def _save(
        self,
        name: str,
        output: Output,
        base_version: int | None,
        keeping: Sequence[str],
    ) -> dict:
        """Write the output and return its metadata. The table also includes its rows as of `base_version`, if set."""
        target_path = self.asset_path(name)
        options = output.options | output.writer_options
        output.rows.write.save(
            target_path,
            output.format,
            partitionBy=list(output.partition_by) or None,
            **options,
        )
        if output.has_plain_partitions:
            folders = [
                f"{self.folder}/{partition}"
                for partition in Folder(self.store.spark, target_path).names()
            ]
        elif (
            output.partition_by
            and not Folder(self.store.spark, target_path).has_partitions()
        ):
            folders = []
        else:
            folders = [self.folder]
        schema = output.rows.schema.jsonValue()
        folders = [*keeping, *folders]
        return dict(
            format=output.format,
            options=output.options,
            schema=schema,
            folders=folders,
            earlier=base_version,
        )


class TableStore:
    """The tables under `path`, at the latest or a given version. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._states: dict[int, dict] = {0: {"tables": {}, "steps": []}}
        self.version = self._latest_version() if version is None else version

    @property
    def progress(self) -> dict | None:
        """The last committed progress of the stream that writes to this store."""
        return self._state(self.version).get("progress")

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def applied(self, step: str) -> bool:
        """Return whether the step has already been committed, so that jobs can skip completed work."""
        return step in self._state(self.version)["steps"]

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """List the table's current data directories under `<path>/<name>/`, optionally filtered to `partitions`."""
        partition_values = None if partitions is None else set(map(str, partitions))
        metadata, folders = self._tables.get(name), []
        while metadata:
            folders += [
                folder
                for folder in metadata["folders"]
                if partition_values is None
                or folder.rpartition("=")[2] in partition_values
            ]
            metadata = (
                metadata.get("earlier")
                and self._state(metadata["earlier"])["tables"][name]
            )
        return sorted(folders)

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruning to the given date or integer `partitions` before listing any files."""
        return self.read_folders(name, self.folders(name, partitions))

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not self.has(name):
            raise KeyError(f"no table {name!r} in {self.path}")
        return _load(self, name, self._tables[name], folders)

    @contextmanager
    def commit(self, *steps: str, progress: dict | None = None) -> Iterator[Commit]:
        """Stage writes, then execute and publish them on exit along with any `steps` or `progress`."""
        commit = Commit(self)
        yield commit
        state = {
            "tables": self._tables
            | dict(
                zip(
                    commit.saves,
                    run_concurrently(self.spark, list(commit.saves.values())),
                )
            ),
            "steps": sorted({*self._state(self.version)["steps"], *steps}),
            "progress": progress or self.progress,
        }
        self._commits.create_text(_commit_file_name(commit.version), json.dumps(state))
        self._states[commit.version], self.version = state, commit.version
        if commit.version > _CACHED_COMMITS:
            self._states.pop(commit.version - _CACHED_COMMITS, None)
        log.info(
            "published %s as version %d of %s",
            ", ".join(commit.saves),
            self.version,
            self.path,
        )

    def replace(self, name: str, output: Output | DataFrame) -> DataFrame:
        """Create or replace one table, and read it back."""
        with self.commit() as commit:
            commit.replace(name, output)
        return self.read(name)

    @property
    def _tables(self) -> dict[str, dict]:
        return self._state(self.version)["tables"]

    def _state(self, version: int) -> dict:
        if version not in self._states:
            self._states[version] = json.loads(
                self._commits.read_text(_commit_file_name(version))
            )
        return self._states[version]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._commits.exists(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _load(
    store: TableStore, name: str, metadata: dict, folders: Sequence[str]
) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    base_path = f"{store.path}/{name}"
    if not folders:
        return create_empty_df(store.spark, schema)
    paths = [f"{base_path}/{folder}" for folder in folders]
    df = store.spark.read.load(
        paths, metadata["format"], schema, basePath=base_path, **metadata["options"]
    )
    return df.select(*map(quoted, schema.names))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that behaves like one read from files."""
    return spark.read.load([], "parquet", schema)


def open_store(
    spark: SparkSession, path: str | None, scratch_prefix: str
) -> TableStore:
    """Open the store at `path`, or a new one in the shared checkpoint directory if no path is given."""
    return TableStore(spark, path or new_scratch_path(spark, scratch_prefix))
