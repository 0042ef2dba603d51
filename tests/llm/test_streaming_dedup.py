"""Test that streaming deduplication matches grouping by full text across batches, restarts and hash collisions."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartloom.llm.streaming_dedup import CopyIndex, drop_exact_duplicates
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support.tables import assert_same_rows, create_dataframe


def write_input_batch(spark, source_dir, rows):
    create_dataframe(spark, plain.DOCS_SCHEMA, rows).coalesce(1).write.parquet(
        str(source_dir), mode="append"
    )
    return str(source_dir)


def expected_decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "keep_id": ids[0],
                "group_size": len(ids),
                "kept": rank == 0,
            }


def assert_decisions(index, rows):
    assert_same_rows(
        index.decisions().drop("locator", "sha256"), expected_decisions(rows)
    )


@pytest.mark.parametrize(
    "digest_bytes", [16, 0], ids=["distinct digests", "all digests collide"]
)
def test_state_persists_across_batches_and_restarts(spark, tmp_path, out, digest_bytes):
    first_batch = [(5, "Same Text"), (1, "same text"), (2, "Élan"), (3, None)]
    second_batch = [(4, "élan"), (6, "same  text"), (7, "")]
    third_batch = [(9, "SAME TEXT"), (0, "ÉLAN"), (None, "same text"), (8, "élan")]
    source_dir = write_input_batch(spark, tmp_path / "a folder", first_batch)
    write_input_batch(spark, source_dir, second_batch)
    assert_decisions(
        CopyIndex(spark, source_dir, out, digest_bytes, files_per_batch=1).catch_up(),
        first_batch + second_batch,
    )
    write_input_batch(spark, source_dir, third_batch)
    assert_decisions(
        CopyIndex(spark, source_dir, out, digest_bytes).catch_up().catch_up(),
        first_batch + second_batch + third_batch,
    )


def test_state_store_uses_rocksdb_and_holds_locators_without_text(spark, tmp_path, out):
    source_dir = write_input_batch(
        spark, tmp_path / "docs", [(1, "other"), (2, "some words")]
    )
    CopyIndex(spark, source_dir, out).catch_up()
    write_input_batch(spark, source_dir, [(3, "Some Words")])
    ledger_df = CopyIndex(spark, source_dir, out).catch_up().ledger()
    assert {row.doc_id: row.first_id for row in ledger_df.collect()} == {
        1: 1,
        2: 2,
        3: 2,
    }
    assert "RocksDB" in Path(out, "_state", "offsets", "1").read_text()
    state_rows = (
        spark.read.format("statestore")
        .load(f"{out}/_state")
        .where("key.digest IS NOT NULL")
        .collect()
    )
    assert (
        len(state_rows) == 2
        and "row=1" in str(state_rows)
        and "words" not in str(state_rows)
    )


def test_batch_retry_after_publish_is_idempotent(spark, tmp_path, out):
    class FailingCopyIndex(CopyIndex):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise OSError("made-up failure")

    source_dir = write_input_batch(spark, tmp_path / "docs", [(1, "a"), (2, "A")])
    with pytest.raises(StreamingQueryException):
        FailingCopyIndex(spark, source_dir, out).catch_up()
    write_input_batch(spark, source_dir, [(3, "a")])
    assert_decisions(
        CopyIndex(spark, source_dir, out).catch_up(), [(1, "a"), (2, "A"), (3, "a")]
    )


def test_handles_edge_case_rows(spark, tmp_path, out):
    rows = plain.edge_case_rows()
    assert_decisions(
        CopyIndex(
            spark, write_input_batch(spark, tmp_path / "docs", rows), out
        ).catch_up(),
        rows,
    )
    docs = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row["doc_id"] for row in expected_decisions(rows) if row["kept"]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
