"""Index of the resources that change notifications reference, keyed by type and id."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.documents import (
    OVERSIZED_JSON_REASON,
    exceeds_variant_limits,
    parse_strict,
)
from chartloom.functions.sql import cols, literal
from chartloom.ingest.resources import (
    IS_LOADABLE,
    NEWEST_FIRST,
    parse_resource_versions,
)
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.store import Commit, TableStore
from chartloom.streaming.batches import run_stream

log = logging.getLogger(__name__)

_RESOURCE_KEY = ("resource_type", "resource_id")

# Compaction retains the latest version per run, so the store can be read as of any set of runs.
VERSIONS = BucketedTable(
    "versions",
    (*_RESOURCE_KEY, "run_id"),
    found_by=_RESOURCE_KEY,
    best_first=NEWEST_FIRST,
    page_rows=32,
)
QUARANTINE = GrowingTable("set_aside", ("file_path", "line_no"), "found_on")
TABLES = (VERSIONS, QUARANTINE)


@dataclass(frozen=True)
class ResourceIndex:
    """Index of resource `versions`. Lines over Spark's variant limits are quarantined in `set_aside` with a reason."""

    store: TableStore

    def catch_up(self, lines: DataFrame) -> "ResourceIndex":
        """Index any new files from a stream of NDJSON lines."""
        run_stream(lines, self.store, index_lines, tables=TABLES)
        if self.store.folders(QUARANTINE.name):
            log.warning(
                "some resources cannot be fetched; see the table 'set_aside' in %s",
                self.store.path,
            )
        return self

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up stored versions by resource_type and resource_id. Each key reads about one page per column."""
        return VERSIONS.find(self.store, keys)


def index_lines(commit: Commit, lines: DataFrame) -> None:
    """Add a batch of NDJSON lines to the index."""
    loadable = lines.where(IS_LOADABLE)
    versions = parse_resource_versions(loadable, parse=parse_strict)
    VERSIONS.append(
        commit, versions.select(*VERSIONS.key, "generated_ts", "line_bytes")
    )
    oversized = loadable.where(exceeds_variant_limits("line_bytes"))
    QUARANTINE.append(
        commit,
        oversized.select(
            "*", *cols(reason=literal(OVERSIZED_JSON_REASON), found_on="current_date()")
        ),
    )
