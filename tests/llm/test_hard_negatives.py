"""Tests that blockwise triplet mining with score buckets matches a brute-force ranking for every score window."""

import math
import random

import pytest
from pyspark.sql import functions as F

from chartloom.llm.hard_negatives import mine_triplets
from tests.support.tables import create_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, tile string, row_key string, vector string"
MAX_LONG = 2**63 - 1


def reference_triplets(rows, n_positives=5, n_negatives=5, window_percent=(80, 100)):
    valid_rows = {
        (vec_id, label, tuple(min(math.floor(256 * x), MAX_LONG) for x in vector))
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    low, high = window_percent
    for anchor_id, anchor_label, anchor in (
        row for row in valid_rows if row[0] % 5 == 0
    ):
        scored = [
            (
                vec_id,
                label,
                max(
                    min(sum(x * y for x, y in zip(anchor, vector)), MAX_LONG), -MAX_LONG
                ),
            )
            for vec_id, label, vector in valid_rows
        ]
        scored.sort(key=lambda row: (-row[2], row[0]))
        positives = [
            row for row in scored if row[1] == anchor_label and row[0] != anchor_id
        ]
        for positive_id, _, pos_score in positives[:n_positives]:
            negatives = [
                row
                for row in scored
                if row[1] != anchor_label
                and low * pos_score <= 100 * row[2] <= high * pos_score
            ]
            for rank, (negative_id, _, neg_score) in enumerate(
                negatives[:n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score


def collect_mined_triplets(spark, rows, **options):
    return sorted(
        map(
            tuple,
            mine_triplets(
                create_dataframe(spark, SCHEMA, rows),
                F.expr("vec_id % 5 = 0"),
                **options,
            ).collect(),
        )
    )


def random_embedding_rows(n_rows, spread):
    rng = random.Random(spread)
    return [
        (n, [rng.randint(-spread, spread) / 256 for _ in range(3)], rng.randrange(3))
        for n in range(-5, n_rows)
    ]


@pytest.mark.parametrize(
    ("spread", "options"),
    [
        (200, {}),
        (2, {}),
        (9, {"n_positives": 40, "n_negatives": 2, "window_percent": (50, 120)}),
    ],
    ids=["distinct scores", "ties everywhere", "many wide windows"],
)
def test_triplets_across_many_blocks(spark, spread, options):
    rows = random_embedding_rows(120, spread)
    expected = sorted(reference_triplets(rows, **options))
    assert (
        len(expected) > 100
        and collect_mined_triplets(spark, rows, block_values=160, **options) == expected
    )


def test_negatives_from_lower_buckets_respect_window_lower_bound(spark):
    scores = {
        1: 100,
        2: 90,
        3: 0,
        4: -10,
        11: 101,
        12: 100,
        13: 90,
        14: 80,
        16: 79,
        17: 71,
        18: 0,
        19: -9,
    }
    rows = [
        (0, [1 / 256], 0),
        *(
            (vec_id, [score / 256], int(vec_id > 10))
            for vec_id, score in scores.items()
        ),
    ]
    pairs = [
        (positive, negative)
        for _, positive, _, negative, *_ in collect_mined_triplets(spark, rows)
    ]
    assert pairs == [(1, 12), (1, 13), (1, 14), (2, 13), (2, 14), (2, 16), (3, 18)]


def test_handles_edge_case_rows(spark):
    invalid = [(None, [1.0], 0), (200, None, 0), (205, [1.0], None)]
    invalid += [
        (210 + n, [1.0, x], n % 2)
        for n, x in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    ragged = [
        (300, [], 0),
        (305, [0.02], 1),
        (310, [0.01] * 50_000, 2),
        (311, [0.01] * 40_000, 2),
        (315, [1.0], 7),
    ]
    duplicates = [(400 + n, [0.03, 0.03, 0.03], n % 2) for n in range(30)]
    rows = (
        random_embedding_rows(40, 9) * 2
        + [(10, [0.01, 0.02, 0.03], 1)]
        + invalid
        + ragged
        + duplicates
    )
    assert collect_mined_triplets(spark, rows) == sorted(reference_triplets(rows))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [(2**30 + n) / 256, n / 256], n % 2) for n in range(12)] + [
        (n, [2.0**50], n % 2) for n in (20, 21, 22)
    ]
    rows.append((23, [1e300], 1))
    triplets = collect_mined_triplets(spark, rows)
    assert triplets == sorted(reference_triplets(rows)) and {
        row[-1] == MAX_LONG for row in triplets
    } == {True, False}


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert collect_mined_triplets(spark, rows) == []
