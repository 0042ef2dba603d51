"""Test that lookups, merges and compactions access only the relevant data, regardless of table size or history."""

import math
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from chartloom import TableStore
from chartloom.sources import buckets
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.compaction import (
    COMPACTION_INTERVAL_BATCHES,
    SMALL_FOLDER_BYTES,
    GrowingTable,
    compact_if_due,
    select_folders_to_compact,
)
from chartloom.streaming.resource_index import VERSIONS, ResourceIndex
from tests.support.tables import create_dataframe
from tests.support.task_log import logged_tasks

NOTES_TABLE = BucketedTable("notes", ["id"], found_by=["id"])


def merge_and_read(store: TableStore, source_df, **options) -> set:
    with store.commit() as commit:
        NOTES_TABLE.merge(commit, source_df, **options)
    return set(store.read("notes").drop("key_hash", "bucket").collect())


def names(spark, count: int):
    return spark.range(count).selectExpr(
        "'Observation' AS resource_type", "md5(string(id)) AS resource_id"
    )


def build_resource_index(spark, folder: Path, count: int) -> ResourceIndex:
    line_expr = "binary(sha2(resource_id, 512) || sha2(resource_id, 384)) AS line_bytes"
    with TableStore(spark, folder).commit() as commit:
        VERSIONS.append(
            commit,
            names(spark, count).selectExpr(
                "*", "'r' AS run_id", "now() AS generated_ts", line_expr
            ),
        )
    return ResourceIndex(commit.store)


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory):
    return [
        build_resource_index(spark, tmp_path_factory.mktemp("index"), count)
        for count in (50_000, 500_000)
    ]


@pytest.mark.parametrize("n_names", [10, 500])
def test_lookup_scans_at_most_one_page_per_key_regardless_of_table_size(
    spark, indexes, tmp_path, n_names
):
    for i, index in enumerate(indexes):
        matched_df = index.find(names(spark, n_names))
        with logged_tasks(spark, tmp_path / str(i)) as log:
            assert len(matched_df.collect()) == n_names
        assert (
            len(matched_df.inputFiles()) <= n_names
            and log.scanned <= n_names * VERSIONS.page_rows
        )


def test_bloom_filters_prune_row_groups_without_the_key(indexes):
    file = next(Path(indexes[0].store.path).rglob("part-*.parquet"))
    (existing_hash,) = duckdb.execute(
        "SELECT key_hash FROM read_parquet(?)", [str(file)]
    ).fetchone()
    probe_sql = "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe('{}', 'key_hash', {})"
    assert [
        duckdb.execute(probe_sql.format(file, key)).fetchone()[0]
        for key in (existing_hash, existing_hash + 1)
    ] == [False, True]


def test_lookup_handles_more_keys_than_the_filter_limit(spark, indexes):
    assert indexes[0].find(names(spark, 60_000)).count() == 50_000


def test_merge_replaces_whole_rows_and_never_matches_null_keys(spark, out):
    store = TableStore(spark, out)
    merge_and_read(
        store,
        create_dataframe(
            spark, "id string, note string", [("a", "old"), ("b", "old"), (None, "old")]
        ),
    )
    source_df = create_dataframe(
        spark,
        "id string, note string, city string",
        [("b", None, "X"), ("c", "new", "Y"), (None, "new", "Z")],
    )
    expected = {
        ("a", "old", None),
        (None, "old", None),
        ("b", None, "X"),
        ("c", "new", "Y"),
        (None, "new", "Z"),
    }
    assert merge_and_read(store, source_df) == expected
    remaining = merge_and_read(
        store, source_df.where("id IS NOT NULL"), removes="city = 'X'"
    )
    assert remaining == expected - {("b", None, "X")}


def test_single_row_merge_rewrites_one_bucket_without_shuffling_target_rows(
    spark, tmp_path, out
):
    store = TableStore(spark, out)
    rows_before = merge_and_read(
        store, spark.range(8000).selectExpr("id", "'old' AS note")
    )
    files_before = set(store.read("notes").inputFiles())
    with logged_tasks(spark, tmp_path / "log") as log, store.commit() as commit:
        NOTES_TABLE.merge(commit, spark.range(7, 8).selectExpr("id", "'new' AS note"))
    assert len(files_before ^ set(store.read("notes").inputFiles())) == 2
    assert log.scanned < 1000 and sum(map(sum, log.shuffled.values())) <= 2
    assert set(store.read("notes").select("id", "note").collect()) ^ rows_before == {
        (7, "old"),
        (7, "new"),
    }


def test_merge_handles_unbucketed_target_and_source_over_broadcast_limit(
    spark, out, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BROADCAST_ROWS", 5)
    store = TableStore(spark, out)
    store.replace("notes", spark.range(60).selectExpr("id", "0 AS run"))
    for run in (1, 2):
        rows = merge_and_read(
            store, spark.range(20 * run, 70).selectExpr("id", f"{run} AS run")
        )
    assert rows == {(key, min(key // 20, 2)) for key in range(70)}


def test_compaction_increases_bucket_count_when_buckets_are_oversized(
    spark, out, monkeypatch
):
    store = TableStore(spark, out)
    table = replace(NOTES_TABLE, best_first=["run DESC"])
    for run in (1, 2):
        with store.commit() as commit:
            table.append(
                commit, spark.range(4000 // run).selectExpr("id", f"{run} AS run")
            )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 6000)
    compact_if_due(store, [table], batches_done=2)
    assert len(
        {folder.partition("/")[2] for folder in store.folders("notes")}
    ) == 32 and not table.is_outgrown(store)
    matched_df = table.find(store, spark.range(1999, 2001))
    assert sorted(matched_df.select("id", "run").collect()) == [(1999, 2), (2000, 1)]


def test_files_and_commits_read_stay_bounded_over_many_batches(spark, out):
    table = GrowingTable("counts", ["id"], "day", ["batch DESC"])
    store = TableStore(spark, out)
    n_batches = 3 * COMPACTION_INTERVAL_BATCHES + 2
    for batch in range(1, n_batches + 1):
        batch_df = spark.range(batch, batch + 3, numPartitions=1).selectExpr(
            "id", f"{batch} AS batch", "0 AS day"
        )
        with store.commit() as commit:
            table.append(commit, batch_df)
        compact_if_due(store, [table], batch)
        assert len(store.folders("counts")) <= COMPACTION_INTERVAL_BATCHES
    # Deliberately corrupt the older commit files so that reading any of them fails the test.
    for commit_file in sorted(Path(out, "_commits").glob("0*.json"))[:-3]:
        commit_file.write_text("no longer JSON")
    latest_df = table.current(TableStore(spark, out)).select("id", "batch")
    assert sorted(latest_df.collect()) == [
        (key, min(key, n_batches)) for key in range(1, n_batches + 3)
    ]


@pytest.mark.parametrize("n_batches", [500, 20_000])
def test_compaction_bounds_folder_count_and_write_amplification(n_batches):
    backlog_bytes = 100_000 * SMALL_FOLDER_BYTES
    folder_sizes = {"backlog": backlog_bytes}
    rewritten_bytes = 0
    for batch in range(1, n_batches + 1):
        folder_sizes[f"batch {batch}"] = SMALL_FOLDER_BYTES
        if batch % COMPACTION_INTERVAL_BATCHES == 0:
            folder_sizes[f"folded {batch}"] = sum(
                map(folder_sizes.pop, select_folders_to_compact(folder_sizes))
            )
            rewritten_bytes += folder_sizes[f"folded {batch}"]
            assert len(folder_sizes) <= math.log2(n_batches)
    assert folder_sizes[
        "backlog"
    ] == backlog_bytes and rewritten_bytes < n_batches * SMALL_FOLDER_BYTES * math.log2(
        n_batches
    )
