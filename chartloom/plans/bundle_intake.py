"""Ingest exported bundle files into the patients table in three stages: convert, stage, merge.

Each stage records its completed runs in the same commit as its output. A rerun or resumed job
therefore processes only pending runs, and new run folders are picked up automatically.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from chartloom.functions.sql import cols, is_in
from chartloom.ingest import bundles
from chartloom.ingest.patients import patient_rows
from chartloom.ingest.resources import parse_resource_versions
from chartloom.ingest.staging import append_to_staging, staged_lines
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore

# Patients without an id share one row, so the key is wrapped in a struct for null-safe equality.
_PATIENTS = BucketedTable("patients", ["identity"], found_by=["identity"])


def stage_runs(commit: Commit, runs: Sequence[str]) -> None:
    """Stage runs that were converted but not yet staged, keeping each line's source bundle."""
    append_to_staging(commit, bundles.read_converted_lines(commit.store, runs))


def merge_runs(commit: Commit, runs: Sequence[str]) -> None:
    """Upsert the runs' staged Patients into `patients`, keeping the latest version and a total version count."""
    versions = parse_resource_versions(
        staged_lines(commit.store, ["Patient"]).where(is_in("run_id", runs))
    )
    df = patient_rows(versions, ["file_path", "line_no"]).selectExpr(
        "*", "1L AS versions"
    )
    merge_key = cols(identity="struct(patient_id)")
    if commit.store.has("patients"):
        df = materialize(df)
        existing = _PATIENTS.find(commit.store, df.select(*merge_key))
        df = df.unionByName(materialize(existing.select(df.columns)))
    fields = ", ".join(
        column for column in df.columns if column not in ("patient_id", "versions")
    )
    merged = df.groupBy("patient_id").agg(
        *cols(
            newest=f"max_by(struct({fields}), struct(generated_ts, file_path, line_no))",
            versions="sum(versions)",
        )
    )
    _PATIENTS.merge(
        commit, merged.select("patient_id", "newest.*", "versions", *merge_key)
    )


def run_intake(
    store: TableStore,
    bundles_dir: str,
    now: datetime,
    locale: bundles.Locale = bundles.Locale(),
) -> None:
    """Convert, stage and merge every run folder. Invalid files are recorded in `skipped_files`."""
    runs = bundles.convert_new_runs(store, bundles_dir, now, locale, stage=True)
    _process_pending_runs(store, "stage", stage_runs, runs)
    _process_pending_runs(store, "merge", merge_runs, runs)


def _process_pending_runs(
    store: TableStore,
    stage_name: str,
    stage_fn: Callable[[Commit, Sequence[str]], None],
    runs: Sequence[str],
) -> None:
    if pending := [run for run in runs if not store.applied(f"{stage_name}:{run}")]:
        with store.commit(*(f"{stage_name}:{run}" for run in pending)) as commit:
            stage_fn(commit, pending)
