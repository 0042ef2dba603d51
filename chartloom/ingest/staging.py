"""The append-only staging table for raw JSON, and the quarantine table for invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.documents import is_blank, parse_or_fail
from chartloom.functions.sql import cols, evaluate_once, is_in
from chartloom.ingest.arrivals import LEDGER_TABLES, Arrivals
from chartloom.ingest.resources import IS_LOADABLE, STAGING_FOLDER
from chartloom.sources.compaction import compact_if_due
from chartloom.sources.files import read_lines
from chartloom.sources.layout import clustered_parquet
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore


def append_to_staging(commit: Commit, lines: DataFrame) -> None:
    """Append valid JSON lines to `staging` as `raw` text, and all other non-blank lines to `quarantine`.

    Both tables preserve the other columns of `lines`. Staging is partitioned by resource type, so that
    each downstream table reads only the partitions it needs.
    """
    other_cols = [column for column in lines.columns if column != "line_bytes"]
    parsed = evaluate_once(
        lines.where(f"NOT {is_blank('line_bytes')}"),
        document=parse_or_fail("line_bytes"),
    )
    routing_cols = cols(is_json="document IS NOT NULL", resource_type=STAGING_FOLDER)
    classified = materialize(parsed.select(*lines.columns, *routing_cols))
    staged = classified.where("is_json").selectExpr(
        *other_cols, "string(line_bytes) AS raw", "resource_type"
    )
    commit.append("staging", clustered_parquet(staged, ["resource_type"]))
    commit.append(
        "quarantine",
        classified.where("NOT is_json").select(lines.columns).hint("rebalance"),
    )


def stage_landed_files(store: TableStore, landing_dir: str) -> None:
    """Recursively load new NDJSON files into staging. Files must land atomically, e.g. via a rename."""
    arrivals = Arrivals.find(store, landing_dir, f"{IS_LOADABLE} AND size > 0")
    if arrivals.are_due(store):
        with store.commit() as commit:
            append_to_staging(commit, read_lines(landing_dir, arrivals.files))
            arrivals.record(commit, arrivals.files)
        compact_if_due(store, LEDGER_TABLES, store.version)


def staged_lines(store: TableStore, types: Sequence[str]) -> DataFrame:
    """Read staged resources of the given types as `line_bytes`, ready for `parse_resource_versions`."""
    staged = store.read("staging").where(is_in("resource_type", types))
    return staged.selectExpr(
        "* EXCEPT (raw, resource_type)", "binary(raw) AS line_bytes"
    )


def build_staging_report(store: TableStore) -> DataFrame:
    """Count the staged, quarantined and Patient lines in each loaded file."""
    staged = store.read("staging").select("file_path", "resource_type")
    quarantined = store.read("quarantine").select("file_path")
    return (
        staged.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            *cols(
                staged_lines="count(resource_type)",
                quarantined_lines="count_if(resource_type IS NULL)",
                patient_lines="count_if(resource_type = 'Patient')",
            )
        )
    )
