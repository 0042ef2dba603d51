"""Shared helpers for corpus operators: row keys, size-bounded batches and checkpointing."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.arrays import slice_by_budget
from chartloom.operators.joins import broadcast_if_few
from chartloom.session import settings
from chartloom.sources.scratch import new_scratch_path

# Approximate amount of text a task processes at once. A longer text is processed on its own.
BATCH_BYTES = 2**20
# Steps whose cost scales with the number of distinct words benefit from larger batches.
LARGE_BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, object]


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a public tokenizer's file. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def row_key(docs: DataFrame) -> Column:
    """Hash `doc_id` and `text` to distinguish rows with duplicate or null ids."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def select_keyed_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `row_key`, `text` and any `extra_cols`, replacing null text with an empty string."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    doc_id = docs["doc_id"].cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        row_key(docs).alias("row_key"),
        text.alias("text"),
        *extra_cols
    )


def exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id` and `row_key`, keeping all columns of `docs`."""
    keys_df = broadcast_if_few(
        checkpoint_rows(excluded_df.select("doc_id", "row_key").distinct(), "dropped")
    )
    join_condition = (row_key(docs) == keys_df["row_key"]) & docs["doc_id"].cast(
        "long"
    ).eqNullSafe(keys_df["doc_id"])
    return docs.join(keys_df, join_condition, "left_anti")


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches with about `batch_bytes` of `text`. It must yield `schema`'s columns keyed by name."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches, text, batch_bytes):
            yield from func(batch)

    return map_partitions(df, process_partition, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], text: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[text]).fill_null(0).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of batches. It must yield `schema`'s columns keyed by name.

    This also caps the session's Arrow batch size, so a task's memory use scales with its longest text.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", 2 * LARGE_BATCH_BYTES
    )
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def checkpoint_rows(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write `df` to the shared checkpoint directory and read it back, so the result survives executor loss.

    Upstream shuffles are never read again, so their files are cleaned up immediately. A positive
    `rows_per_file` caps the number of rows in each file.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
