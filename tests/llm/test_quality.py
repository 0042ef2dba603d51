"""Test that the factorisation machine matches the explicit pairwise sum and learns non-linear feature interactions."""

from itertools import combinations

import numpy as np
import pytest

from chartloom.llm import quality
from chartloom.llm.quality import FactorisationMachine, Features
from tests.llm import plain
from tests.llm.plain import make_documents_df, random_text
from tests.support.tables import create_dataframe

LABELS_SCHEMA = "doc_id bigint, label int"


def test_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        (), 0.3, rng.normal(size=9), rng.normal(size=9), rng.normal(size=(9, 4))
    )
    features = Features(
        np.array([0, 3, 4, 8, 2, 1, 3]), rng.normal(size=7), np.array([4, 0, 1, 2])
    )

    def compute_margin(row):
        centred_features = list(
            zip(row.indexes, row.values - model.centres[row.indexes])
        )
        interaction_term = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(centred_features, 2)
        )
        return (
            model.bias
            + sum(model.weights[i] * x for i, x in centred_features)
            + interaction_term
        )

    assert model.margins(features)[0] == pytest.approx(
        [compute_margin(features.take(np.array([row]))) for row in range(4)]
    )


def test_learns_word_and_metadata_interactions(spark):
    cases = [
        ("tart", "law", 0),
        ("tart", None, 1),
        ("tort", "law", 1),
        ("tort", None, 0),
    ]
    rows = [(doc_id, *cases[doc_id % 4]) for doc_id in range(1000)]
    docs = create_dataframe(
        spark, "doc_id bigint, text string, site string, label int", rows
    )
    scores_df = quality.train(docs, docs.where("doc_id >= 4"), metadata=["site"]).score(
        docs.where("doc_id < 4")
    )
    assert [round(row.score) for row in scores_df.orderBy("doc_id").collect()] == [
        label for *_, label in cases
    ]


def test_handles_edge_case_rows_and_labels(spark):
    examples = [
        (seed, random_text(seed, 40) if seed % 2 else f"BUY{seed}!! " * 40)
        for seed in range(100, 160)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples[:40]]
    labels += [(None, 1), (1, 0), (2, None), (4, 1), (4, 0), (9, 1)]
    docs = make_documents_df(spark, examples + plain.edge_case_rows())
    model = quality.train(
        docs, create_dataframe(spark, LABELS_SCHEMA, labels), max_examples=40
    )
    result = model.score(docs).collect()
    scores = {row.doc_id: row.score for row in result}
    assert (
        len(result) == docs.count()
        and all(0 <= row.score <= 1 for row in result)
        and scores[1] == scores[2]
    )
    filtered_df = model.keep_good(docs.where("doc_id BETWEEN 140 AND 159"))
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(141, 160, 2))

    retrained_model = quality.train(
        docs.repartition(5),
        create_dataframe(spark, LABELS_SCHEMA, labels[::-1]),
        max_examples=40,
    )
    assert np.array_equal(retrained_model.factors, model.factors)


def test_handles_empty_input(spark):
    model = quality.train(
        make_documents_df(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert [
        row.score
        for row in model.score(
            make_documents_df(spark, [(1, None), (2, "some text")])
        ).collect()
    ] == [0.5, 0.5]
