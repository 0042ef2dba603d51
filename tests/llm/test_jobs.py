"""Tests that validate the jobs on the generated corpus against SQL specs, Python references or held-out labels."""

import math
import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from chartloom.llm import jobs, specifications
from chartloom.llm.corpus import get_vocabulary_path
from tests.support.tables import assert_same_rows, read_rows, collect_rows

SPEC_SQL_BY_JOB = {
    jobs.substring_dedup: specifications.SUBSTRING_DEDUP_SQL,
    jobs.suffix_array_dedup: specifications.SUFFIX_ARRAY_DEDUP_SQL,
    jobs.exact_dedup: specifications.EXACT_DEDUP_SQL,
    jobs.jaccard_join: specifications.JACCARD_JOIN_SQL,
    jobs.hard_negative_triplets: specifications.HARD_NEGATIVE_TRIPLETS_SQL,
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def docs(medium_dir):
    return index_by_doc_id(read_rows(medium_dir, "documents"))


@pytest.fixture(scope="module")
def relabelled_dir(spark, medium_dir, tmp_path_factory):
    """Write a copy of the corpus with a constant source and wrong language and quality labels on held-out rows."""
    output_dir = str(tmp_path_factory.mktemp("relabelled"))
    projections = {
        "documents": [
            "doc_id",
            "text",
            f"IF({jobs.IS_HELD_OUT}, 'xx', lang) AS lang",
            "'one' AS source",
            "n_chars",
        ],
        "labels": [
            "doc_id",
            f"IF({jobs.IS_HELD_OUT}, 1 - quality, quality) AS quality",
        ],
    }
    for name, columns in projections.items():
        jobs.read_table(spark, medium_dir, name).selectExpr(*columns).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return output_dir


@pytest.mark.parametrize("job", SPEC_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_spec(spark, medium_dir, job):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
        assert_same_rows(
            job(spark, medium_dir),
            conn.sql(SPEC_SQL_BY_JOB[job]).to_arrow_table().to_pylist(),
        )


def test_predicts_languages_of_held_out_documents(
    spark, medium_dir, relabelled_dir, docs
):
    rows = collect_rows(jobs.language_predictions(spark, medium_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in docs
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert_same_rows(
        jobs.language_predictions(spark, relabelled_dir), rows, tolerance=1e-6
    )


def test_predicts_quality_of_held_out_documents(
    spark, medium_dir, relabelled_dir, docs
):
    scored = index_by_doc_id(collect_rows(jobs.quality_scores(spark, medium_dir)))
    assert scored.keys() == docs.keys() and all(
        row["predicted"] == (row["score"] >= 0.7) for row in scored.values()
    )
    held_out_labels = [
        label
        for label in read_rows(medium_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        predictions = [
            scored[label["doc_id"]]["predicted"]
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)
    assert_same_rows(jobs.quality_scores(spark, relabelled_dir), scored.values())


def test_decontamination_counts_benchmark_items_per_document(spark, medium_dir, docs):
    items = [item["text"].casefold() for item in read_rows(medium_dir, "benchmark")]
    expected = {
        doc_id: sum(item in doc["text"].casefold() for item in items)
        for doc_id, doc in docs.items()
    }
    report = jobs.benchmark_decontamination(spark, medium_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.n_items for row in report} == expected
    )


def test_license_scan_counts_base_phrases_and_detects_extra_notices(
    spark, medium_dir, docs
):
    base_phrases = {
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
        "mit": ["mit", "license"],
    }
    extra_notices = {
        "all-rights-reserved": "all rights reserved",
        "cc-by-nc": "cc by nc 4 0",
    }
    expected = []
    for doc_id, doc in docs.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        positions = range(len(words))
        matches = {
            pos: name
            for name, phrase in base_phrases.items()
            for pos in positions
            if words[pos : pos + len(phrase)] == phrase
        }
        labels = {
            *matches.values(),
            *(
                name
                for name, notice in extra_notices.items()
                if notice in " ".join(words)
            ),
        }
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_base": len(matches),
                "first_word": min(matches, default=None),
                "last_word": max(matches, default=None),
                "base_labels": ",".join(sorted(set(matches.values()))),
                "labels": ",".join(sorted(labels)),
            }
        )
    assert_same_rows(jobs.license_scan(spark, medium_dir).drop("score"), expected)


def test_packs_all_tokens_with_near_optimal_sequence_count(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = {}
    for doc_id, doc in docs.items():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected |= {
            (doc_id, start): zlib.crc32(ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        }
    chunks = jobs.best_fit_packing(spark, medium_dir).orderBy("offset").collect()
    seq_lengths = {}
    assert {
        (chunk.doc_id, chunk.start): chunk.ids_crc32 for chunk in chunks
    } == expected
    for chunk in chunks:
        assert chunk.offset == seq_lengths.get(chunk.sequence_id, 0)
        seq_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert (
        max(seq_lengths.values()) == 2048
        and len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 2
    )


def test_html_extraction_preserves_all_body_words(spark, medium_dir):
    rendered = {
        row.page_id: row.text
        for row in jobs.html_extraction(spark, medium_dir).collect()
    }
    for page in read_rows(medium_dir, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            rendered[page["page_id"]].split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )
