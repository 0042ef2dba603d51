"""Exact deduplication as a stateful streaming query over a directory of Parquet files.

The RocksDB state store maps each digest to the id and locator (file and row) of its first occurrence, with no
expiry. Text is never stored in the state. A row that matches a known digest is compared byte for byte with the
text at that locator, so a hash collision never merges different texts. The state is a streaming aggregation,
so each task shuffles one row per digest regardless of how many duplicates it reads.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.sql import cols, is_in
from chartloom.llm.corpus import checkpoint_rows
from chartloom.llm.words import text_bytes
from chartloom.operators.joins import broadcast_if_few, lookup_join
from chartloom.session import settings
from chartloom.sources.scratch import new_scratch_path
from chartloom.sources.store import TableStore

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of local disk before storing any keys.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Identify files by path hash, which keeps state and join rows small while still allowing file pruning.
_FILE_KEY = "xxhash64(_metadata.file_path)"
_LOCATOR = f"named_struct('file', {_FILE_KEY}, 'row', _metadata.row_index)"
_LEDGER_SCHEMA = (
    "doc_id bigint, locator struct<file bigint, row bigint>, sha256 binary,"
    " first_id bigint, first_locator struct<file bigint, row bigint>, colliding_text binary"
)


class CopyIndex:
    """An index of exact duplicate documents in `source`, a Parquet file or directory. Source files must be immutable.

    Texts are compared after lowercasing A-Z, and null text is treated as empty. State and results are stored under
    `folder`, and reopening the index resumes from its checkpoint. The state key is the first `digest_bytes` bytes of
    the SHA-256: a shorter key gives smaller state and more collisions, but never changes the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest_bytes: int = 16,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder
        self.digest_bytes = digest_bytes
        self.files_per_batch = files_per_batch
        self.schema = spark.read.parquet(source).select("doc_id", "text").schema

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that ingests new files and stops, or keeps polling at a `trigger_interval` such as "5 minutes"."""
        parent, _, name = self.source.rpartition("/")
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Use a glob so the source can be a single file or a directory. Accept files of any age.
        new_docs = self._digested(
            reader.option("maxFileAge", "36500d").parquet(f"{parent or '.'}/{{{name}}}")
        )
        # Each file's first row also emits a per-file key, so the micro-batch can identify its input files.
        keys = "array(struct(digest, NULL AS new_file), struct(NULL AS digest, locator.file AS new_file))"
        state = (
            new_docs.withColumn("seen_at", F.current_timestamp())
            .selectExpr(
                "seen_at",
                "locator",
                "doc_id",
                f"inline(slice({keys}, 1, IF(locator.row = 0, 2, 1)))",
            )
            .groupBy("digest", "new_file")
            .agg(*cols(first="min(struct(seen_at, locator, doc_id))"))
            .selectExpr(
                "digest",
                "new_file",
                "first.doc_id AS first_id",
                "first.locator AS first_locator",
            )
        )
        writer = state.writeStream.outputMode("update").foreachBatch(self._record)
        triggered_writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with settings(self.spark, _STATE_STORE_CONFIG):
            return triggered_writer.option(
                "checkpointLocation", f"{self.folder}/_state"
            ).start()

    def catch_up(self) -> "CopyIndex":
        """Ingest all new files, blocking until the query finishes."""
        self.start().awaitTermination()
        return self

    def ledger(self) -> DataFrame:
        """Return one row per ingested document, with the id and locator of its digest's first occurrence.

        `colliding_text` holds the normalised text in the rare case of a hash collision with that first occurrence.
        """
        store = TableStore(self.spark, self.folder)
        return (
            store.read("ledger")
            if store.has("ledger")
            else self.spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def decisions(self) -> DataFrame:
        """Return doc_id, locator, keep_id, group_size, kept and the normalised text's `sha256` per ingested document.

        Exactly one row per group of equal texts is kept: the one with the largest id, with nulls ranked lowest.
        Ties are broken by the largest locator. Other columns are ignored, and empty input returns no rows.
        """
        # On a hash collision, group the colliding text separately from the digest's first occurrence.
        group_key = "struct(first_locator, colliding_text) AS content"
        entries = self.ledger().selectExpr("doc_id", "locator", "sha256", group_key)
        groups = entries.groupBy("content").agg(
            *cols(keeper="max(struct(doc_id, locator))", group_size="count(*)")
        )
        return lookup_join(entries, groups, ["content"], "inner").selectExpr(
            "doc_id",
            "locator",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "sha256",
        )

    def _record(self, state_updates: DataFrame, batch_id: int) -> None:
        """Check a micro-batch's digest matches for hash collisions and idempotently append its rows to the ledger."""
        # A replayed batch must still be materialised, or its state would not be committed.
        state_updates = checkpoint_rows(state_updates, "touched-state")
        spark = state_updates.sparkSession
        store = TableStore(spark, self.folder)
        commit_id = f"batch-{batch_id}"
        new_files = _collect_values(
            state_updates.where("new_file IS NOT NULL").select("new_file")
        )
        if store.applied(commit_id) or not new_files:
            return
        new_docs = self._digested(self._scan(spark, new_files))
        docs_with_state = checkpoint_rows(
            lookup_join(new_docs, state_updates.drop("new_file"), ["digest"], "inner"),
            "arrivals",
        )
        if docs_with_state.where("locator.row = 0").count() != len(new_files):
            raise FileNotFoundError(
                f"files in {self.source} have changed or gone while being read"
            )
        matches = docs_with_state.where("locator != first_locator").select(
            "locator", "first_locator"
        )
        entries = docs_with_state.join(self._collisions(matches), "locator", "left")
        with store.commit(commit_id) as commit:
            commit.append("ledger", entries.drop("digest"))

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return digest matches whose text differs from the first occurrence. Only files containing either are read."""
        locators = checkpoint_rows(
            matches.selectExpr(
                "explode(array(locator, first_locator)) AS locator"
            ).distinct(),
            "wanted",
        )
        source_docs = self._scan(
            matches.sparkSession,
            _collect_values(locators.select("locator.file").distinct()),
        )
        matched_docs = source_docs.selectExpr(f"{_LOCATOR} AS locator", "text").join(
            broadcast_if_few(locators), "locator"
        )
        texts = checkpoint_rows(
            matched_docs.select(
                "locator", _normalise_text(F.col("text")).alias("text")
            ),
            "hit-texts",
        )
        text_pairs = lookup_join(
            matches.join(texts, "locator"),
            texts.toDF("first_locator", "first_text"),
            ["first_locator"],
        )
        return text_pairs.where("NOT text <=> first_text").selectExpr(
            "locator", "text AS colliding_text"
        )

    def _scan(self, spark: SparkSession, file_keys: Sequence[int]) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.source)
            .where(is_in(_FILE_KEY, file_keys))
        )

    def _digested(self, docs: DataFrame) -> DataFrame:
        hashed_docs = docs.select(
            *cols(doc_id="bigint(doc_id)", locator=_LOCATOR),
            _sha256(F.col("text")).alias("sha256"),
        )
        return hashed_docs.selectExpr(
            "*", f"substr(sha256, 1, {self.digest_bytes}) AS digest"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the rows selected by `CopyIndex.decisions` with all their columns.

    The streaming source reads files, so the input is first staged in the shared checkpoint directory.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "copies")
    # Give the other columns placeholder names so they cannot shadow the file metadata column.
    staged_columns = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    docs.toDF(*staged_columns).write.parquet(
        f"{scratch_dir}/landed", compression="zstd"
    )
    decisions = (
        CopyIndex(spark, f"{scratch_dir}/landed", f"{scratch_dir}/index")
        .catch_up()
        .decisions()
    )
    duplicates = broadcast_if_few(
        checkpoint_rows(decisions.where("NOT kept").select("locator"), "dropped")
    )
    staged_docs = spark.read.parquet(f"{scratch_dir}/landed").withColumn(
        "locator", F.expr(_LOCATOR)
    )
    return (
        staged_docs.join(duplicates, "locator", "left_anti")
        .select(*staged_columns)
        .toDF(*docs.columns)
    )


def _collect_values(df: DataFrame) -> list:
    return [value for (value,) in df.collect()]


def _normalise_text(text: Column) -> Column:
    """Return UTF-8 bytes with A-Z lowercased. Spark's `lower` also changes non-ASCII letters, and `translate` is slow."""

    def lowercase_ascii(texts: pa.Array) -> pa.Array:
        return pa.array([text.lower() for text in text_bytes(texts)], pa.binary())

    return F.arrow_udf(lowercase_ascii, "binary")(text.cast("string"))


def _sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the normalised text."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in text_bytes(texts)],
            pa.binary(),
        )

    # Make the result non-nullable so Spark does not evaluate the UDF again for a join's null filter.
    return F.coalesce(
        F.arrow_udf(compute_digests, "binary")(text.cast("string")), F.lit(b"")
    )
