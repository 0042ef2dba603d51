"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most the current stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm import decontamination, jobs, parity_join, streaming_dedup
from chartloom.llm.corpus import checkpoint_rows
from chartloom.llm.language_id import LanguageModel
from chartloom.session import configure


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that a fitted `model` cannot confidently assign to one of its languages.

    If no model is given, one is trained on the `lang` column. If that is missing or all null, a warning is issued and
    every text with a letter is kept. Null, empty and letterless texts are always dropped, as are language ties. Texts
    are scored in full, duplicate rows get the same result, other columns pass through, and empty input yields no rows.
    """
    configure(spark)
    return (model or jobs.train_language_model(docs)).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest ID.

    Texts are compared in full, and null is treated as empty. Duplicate rows are reduced to one. Other columns pass
    through even when null, and empty input yields no rows.
    """
    configure(spark)
    return streaming_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Texts are compared in full. Null texts and texts with no words match nothing and are kept. Other columns pass
    through even when null, and empty input yields no rows. Duplicate rows are handled by the previous stage.
    """
    configure(spark)
    return parity_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null and empty texts are kept, and null items match nothing. Duplicate rows are kept or dropped together. Other
    columns pass through even when null, and empty input yields no rows.
    """
    configure(spark)
    return decontamination.drop_contaminated_docs(
        docs, jobs.read_benchmark(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document into 2,048-token sequences and return one row per chunk.

    Longer documents are split into chunks, and a null or empty document yields only its end token. Every row is
    packed, including duplicates and rows with a null ID. Other columns are ignored, and empty input yields no rows.
    """
    configure(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, language_model: LanguageModel | None = None
) -> DataFrame:
    """Apply all stages to the `documents` table under `sf_dir`, and return the packed chunks.

    The first stage drops null and empty texts, and the second removes duplicate rows. Other columns pass
    through the filters even when null, and an empty table yields no rows.
    Unlabeled raw text is filtered by language only if a fitted `language_model` is given.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is keep_known_languages:
            stage = partial(stage, model=language_model)
        docs = checkpoint_rows(stage(spark, docs, sf_dir), name)
    return docs
