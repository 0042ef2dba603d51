"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, html) and `embeddings` (vec_id, embedding, label). A quarter of the ids are
held out and never used for training.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.sql import cols, is_in
from chartloom.llm import (
    cover_anchors,
    decontamination,
    hard_negatives,
    html_text,
    language_id,
    licenses,
    manifest,
    packing,
    parity_join,
    quality,
    secret_scan,
    sparse_suffixes,
)
from chartloom.llm.corpus import get_vocabulary_path
from chartloom.llm.streaming_dedup import CopyIndex
from chartloom.llm.words import text_bytes
from chartloom.session import configure
from chartloom.sources.concurrency import spread
from chartloom.sources.scratch import new_scratch_path
from chartloom.sources.store import TableStore

IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(configure(spark).read.parquet(f"{folder}/{name}.parquet"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return decontamination.split_questions_and_answers(
        spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def train_language_model(
    docs: DataFrame, tokenizers: str | None = None
) -> language_id.LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    pieces = language_id.read_pieces(
        get_vocabulary_path("piece_bpe_32k.model", tokenizers)
    )
    return language_id.train(docs.where(f"NOT {IS_HELD_OUT}"), pieces)


def build_packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its tokens."""
    chunks = packing.tokenise_and_chunk(
        docs, get_vocabulary_path("word_bpe_49k.json", tokenizers)
    )
    return packing.pack(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def _build_removal_report(deduplicated_docs: DataFrame) -> DataFrame:
    """Replace each text with a SHA-256 digest of its words. Splitting bytes is far cheaper than using a regex."""

    def hash_normalised_texts(texts: pa.Array) -> pa.Array:
        normalised_texts = (b" ".join(text.split()) for text in text_bytes(texts))
        return pa.array(
            [hashlib.sha256(text).hexdigest() for text in normalised_texts], pa.string()
        )

    kept_sha256 = F.arrow_udf(hash_normalised_texts, "string")("text").alias(
        "kept_sha256"
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", kept_sha256, F.size("spans").alias("n_spans")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller id, and report the result per document."""
    return _build_removal_report(
        cover_anchors.remove_duplicate_spans(read_table(spark, folder, "documents"))
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, and how strong the match is."""
    return decontamination.build_leak_report(
        read_table(spark, folder, "documents"), read_benchmark(spark, folder)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the labels and predict the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"NOT {IS_HELD_OUT}")
    model = quality.train(
        docs, labels.selectExpr("doc_id", "quality AS label"), metadata=["n_chars"]
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.7D) AS predicted",
    )


def language_predictions(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's most likely language, using a model trained on the labelled documents."""
    docs = read_table(spark, folder, "documents")
    predictions = train_language_model(docs, tokenizers).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 50+ words that also occur in a document with a smaller id, and report the result per document."""
    return _build_removal_report(
        sparse_suffixes.remove_repeats(read_table(spark, folder, "documents"))
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Plan how each document's tokens are packed into 2,048-token training sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizers)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def exact_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Choose the row to keep in each group of identical texts. Reruns with the same `out` ingest only new files."""
    index = CopyIndex(
        configure(spark),
        f"{folder}/documents.parquet",
        out or new_scratch_path(spark, "copies"),
    )
    decisions = index.catch_up().decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(sha256)) AS text_sha256"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return parity_join.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    ).drop("row_key")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document, by name or by notice text."""
    return licenses.scan(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(base_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the locations of passwords, keys and tokens in each document, without the secret values."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, span -> {is_in('span.kind', kinds)})"

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = {f"n_{kind}": f"bigint(size({filter_spans(kind)}))" for kind in base_kinds}
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *cols(
            **counts,
            base_sha256=f"sha2({format_spans(filter_spans(*base_kinds))}, 256)",
            spans=format_spans("spans"),
        ),
    )


def hard_negative_triplets(
    spark: SparkSession, folder: str, anchor_every: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets, using ids divisible by `anchor_every` as anchors."""
    return hard_negatives.mine_triplets(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def corpus_manifest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the Merkle manifest of the documents and return an inclusion proof for each."""
    return manifest.Manifest.build(
        manifest.compute_leaves(read_table(spark, folder, "documents")), out
    ).proofs()


def manifest_audit(
    spark: SparkSession, folder: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against the manifest in `manifest_dir`, which defaults to the `manifest` subfolder."""
    published_manifest = manifest.Manifest(
        TableStore(spark, manifest_dir or f"{folder}/manifest")
    )
    return published_manifest.audit(
        manifest.compute_leaves(read_table(spark, folder, "documents"))
    )
