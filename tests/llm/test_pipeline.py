"""Test that each corpus pipeline stage drops exactly the rows it is meant to filter out."""

import pytest

import corpus_pipeline
from chartloom.llm import jobs
from chartloom.llm.corpus import checkpoint_rows
from tests.llm.plain import CONFLICTING_COLUMNS, apply_random_edits, random_text
from tests.support.tables import create_dataframe

SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string",
        *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
    ]
)
BENCHMARK_ITEM = random_text("a made-up test item", 30)


def write_corpus(spark, data_dir, rows):
    create_dataframe(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [(doc_id, random_text(doc_id, 120), "en") for doc_id in range(10, 20)]
    valid_rows = clean_rows + [
        (20, random_text(20, 50), None),
        (None, random_text(21, 50), "en"),
        (22, random_text(22, 100_000), "en"),
    ]
    dropped_by_stage = {
        "language_id": [(30, None, "en"), (31, "", None), (32, "404 - 500", "en")],
        "exact_dedup": [(1, clean_rows[0][1].upper(), "en"), clean_rows[1]],
        "jaccard_join": [(40, apply_random_edits(clean_rows[2][1], 1, 2), "en")],
        "benchmark_decontamination": [
            (50, f"{random_text(50, 200)} {BENCHMARK_ITEM}", "en")
        ],
    }
    remaining_rows = valid_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    data_dir = write_corpus(spark, tmp_path, remaining_rows)
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(dropped_by_stage)
    for name, stage in filter_stages:
        docs = checkpoint_rows(stage(spark, docs, data_dir), name)
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert docs.dtypes == source_df.dtypes
        assert sorted((row[:3] for row in docs.collect()), key=str) == sorted(
            remaining_rows, key=str
        )
    assert {
        segment.doc_id for segment in packing_stage(spark, docs, data_dir).collect()
    } == {row[0] for row in valid_rows}


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


@pytest.mark.parametrize(
    "columns", [["doc_id", "text", "lang"], ["doc_id", "text"]], ids=["null", "absent"]
)
def test_unlabelled_corpus_is_filtered_by_language_only_with_explicit_model(
    spark, columns
):
    def get_retained_ids(model=None):
        return sorted(
            row.doc_id
            for row in corpus_pipeline.keep_known_languages(
                spark, raw_df, "", model
            ).collect()
        )

    raw_df = create_dataframe(
        spark,
        SCHEMA,
        [(1, "the fine weather"), (2, "Погода хорошая"), (3, "404"), (4, None)],
    ).select(columns)
    assert get_retained_ids() == [1, 2]
    assert get_retained_ids(
        jobs.train_language_model(
            create_dataframe(spark, SCHEMA, [(1, "the weather is fine", "en")])
        )
    ) == [1]
