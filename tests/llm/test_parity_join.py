"""Test that the sketch-based similarity join finds the same clusters as a brute-force pairwise comparison."""

import random

import pytest

from chartloom.llm import parity_join
from tests.llm import plain
from tests.llm.plain import make_documents_df, apply_random_edits, random_text
from tests.support.tables import assert_same_rows


def assert_matches_brute_force(spark, rows, **options):
    result = parity_join.cluster_near_duplicates(
        make_documents_df(spark, rows), **options
    ).drop("row_key", "kept")
    assert_same_rows(result, plain.find_near_duplicate_groups(rows, **options))


def make_near_duplicate_rows():
    """Build rows on both sides of the similarity threshold and band boundaries, plus edit chains and shared boilerplate."""
    texts = []
    for size in (6, 12, 40, 390, 500, 520, 1020):
        text = random_text(size, size)
        texts += [
            apply_random_edits(text, seed, 1 + seed * size // 200) for seed in range(10)
        ]
        texts += [
            f"{text} {random_text('tail', n_extra)}"
            for n_extra in range((size - 4) // 3, (size - 4) // 3 + 2)
        ] + [text]
    chain_text = random_text("chain", 120)
    texts += [
        chain_text := apply_random_edits(chain_text, seed, 2) for seed in range(25)
    ]
    texts += [
        f"{random_text('boilerplate', 60)} {random_text(seed, 4 + seed % 30)}"
        for seed in range(90)
    ]
    return list(zip(random.Random(0).sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "options", [{}, {"threshold": 0.4, "shingle_words": 2}, {"threshold": 1.0}], ids=str
)
def test_clusters_match_brute_force(spark, options):
    assert_matches_brute_force(spark, make_near_duplicate_rows(), **options)


def test_finds_all_similar_pairs_of_distinct_texts(crowded_spark, monkeypatch):
    monkeypatch.setattr(parity_join, "_COMMON_IN_ALL", 6)
    rows = make_near_duplicate_rows()
    pairs_df, members_df = parity_join.find_similar_pairs(
        make_documents_df(crowded_spark, rows + rows[:9])
    )
    text_by_key = {
        bytes(member.text_key): dict(rows)[member.doc_id]
        for member in members_df.collect()
    }
    actual = [
        (*sorted(text_by_key[bytes(key)] for key in pair[:2]), pair.jaccard)
        for pair in pairs_df.collect()
    ]
    texts = sorted({text for _, text in rows})
    expected = plain.similar_pairs([plain.shingle_set(text) for text in texts])
    assert sorted(actual) == [
        (texts[left], texts[right], jaccard) for left, right, jaccard in expected
    ]


def test_relayed_routing_preserves_clusters(spark, relayed_routes):
    assert_matches_brute_force(spark, make_near_duplicate_rows())


def test_handles_short_texts_with_small_vocabulary(spark):
    assert_matches_brute_force(
        spark,
        [(seed, random_text(seed, 1 + seed % 12, vocabulary=2)) for seed in range(300)],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "É"),
        (6, "é"),
    ]
    result = (
        parity_join.cluster_near_duplicates(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in result] == [
        (3, 1),
        (4, 1),
        (2, 3),
        (3, 4),
        (1, 5),
        (1, 6),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(spark, plain.edge_case_rows())
    assert_matches_brute_force(spark, [])


def test_comparison_count_is_linear_for_large_cluster_with_near_misses(
    spark, monkeypatch
):
    pair_counts = []
    original_linked = parity_join._linked

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_linked(pairs, *args)

    monkeypatch.setattr(parity_join, "_linked", record_pair_count)
    text = random_text("original", 200)
    near_misses = [
        (seed, f"{text.split(' ', 30)[-1]} {random_text(seed, 30)}")
        for seed in range(2000, 2500)
    ]
    rows = (
        [(seed, apply_random_edits(text, seed, seed % 3)) for seed in range(1500)]
        + near_misses
        + [(2500, None)]
    )
    rows += [
        (seed, f"{random_text(seed, 30)} {text.split(' ', 30)[-1]}")
        for seed in range(2501, 2600)
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = parity_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, *range(2000, 2600)]
    assert sum(pair_counts) < 5 * len(rows)
