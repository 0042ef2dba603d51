"""Test the lattice against brute-force segmentation, and the language model on edge cases."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import language_id
from chartloom.llm.corpus import get_vocabulary_path
from chartloom.llm.language_id import Lattice, PieceTrie
from tests.llm.plain import make_documents_df
from tests.support.tables import create_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRIE = PieceTrie(
    [
        b" a",
        b"ab",
        b"aba",
        b" ab",
        b"ba",
        b"bab",
        *map(str.encode, ["é", "aé", "日", "日本", "本語"]),
    ]
)
WORDS = [b"a", b"abab", b"bababab", "aéb".encode(), b"\xff"]


def segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 3).T


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            1,
            "The weather is fine and the children are playing with their friends.",
            "en",
        ),
        (2, "Das Wetter ist schön und die Kinder spielen mit ihren Freunden.", "de"),
        (None, "Погода хорошая, и дети играют со своими друзьями.", "ru"),
        (4, "Not labelled", None),
        (5, None, "fr"),
    ]
    pieces = language_id.read_pieces(get_vocabulary_path("piece_bpe_32k.model"))
    return language_id.train(create_dataframe(spark, LABELLED_SCHEMA, rows), pieces)


def test_forward_pass_sums_all_segmentations(probabilities):
    expected = [
        sum(probabilities[path].prod(axis=0) for path in segmentations(b" " + word))
        for word in WORDS
    ]
    assert Lattice(pa.array(WORDS), TRIE).log_likelihoods(
        probabilities
    ) == pytest.approx(np.log(expected))


def test_expected_counts_match_brute_force(probabilities):
    piece_probs = probabilities[:, 0]
    word_counts = np.arange(1, 6)
    expected = np.zeros(len(TRIE.pieces))
    for word, n in zip(WORDS, word_counts):
        paths = list(segmentations(b" " + word))
        for path in paths:
            np.add.at(
                expected,
                path,
                n
                * piece_probs[path].prod()
                / sum(piece_probs[other].prod() for other in paths),
            )
    assert Lattice(pa.array(WORDS), TRIE).expected_counts(
        piece_probs, word_counts
    ) == pytest.approx(expected)


def test_long_word_is_scored_without_underflow_or_truncation(probabilities):
    (actual,) = Lattice(pa.array([b"z" * 100_000]), TRIE).log_likelihoods(probabilities)
    space_log_prob, letter_log_prob = (
        np.log(probabilities[TRIE.pieces.index(piece)]) for piece in (b" ", b"z")
    )
    assert actual == pytest.approx(space_log_prob + 100_000 * letter_log_prob)


def log_forward(word, probabilities):
    log_alpha = np.full(len(word) + 1, -np.inf)
    log_alpha[0], piece_ids = 0, {
        piece: piece_id for piece_id, piece in enumerate(TRIE.pieces)
    }
    for start in range(len(word)):
        for end in range(start + 1, min(start + TRIE.lengths.max(), len(word)) + 1):
            if (piece := word[start:end]) in piece_ids:
                log_alpha[end] = np.logaddexp(
                    log_alpha[end],
                    log_alpha[start] + np.log(probabilities[piece_ids[piece]]),
                )
    return log_alpha[-1]


def test_log_likelihoods_match_reference_across_word_lengths(probabilities):
    rng = np.random.default_rng(1)
    words = [
        "".join(rng.choice(list("日本語"), 10_000)).encode(),
        *((b"ab" * 40)[:size] for size in range(20, 52)),
    ]
    actual = Lattice(pa.array(words), TRIE).log_likelihoods(probabilities)[:, 0]
    assert actual == pytest.approx(
        [log_forward(b" " + word, probabilities[:, 0]) for word in words], rel=1e-12
    )


def test_expected_counts_match_log_likelihood_gradient_for_long_words(probabilities):
    piece_probs = probabilities[:, 0]
    word = "ab日本語aébab".encode() * 30
    counts = Lattice(pa.array([word]), TRIE).expected_counts(piece_probs, np.ones(1))
    for piece_id in np.flatnonzero(counts):
        perturbed_probs = piece_probs * np.exp(
            1e-6 * (np.arange(len(piece_probs)) == piece_id)
        )
        gradient = (
            log_forward(b" " + word, perturbed_probs)
            - log_forward(b" " + word, piece_probs)
        ) / 1e-6
        assert counts[piece_id] == pytest.approx(gradient, abs=1e-4)
    assert counts @ TRIE.lengths == pytest.approx(1 + len(word))


def test_reloaded_model_rejects_unknown_languages(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = language_id.LanguageModel.load(spark, str(tmp_path / "model"))
    # The last text is synthetic gibberish.
    texts = [
        "the children are playing",
        "今天天气很好，孩子们在玩。",
        "Ο καιρός είναι καλός",
        "xq zvkj wqpx jjkz qwxv",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert sorted(loaded.predict(docs).collect()) == sorted(
        model.predict(docs).collect()
    )
    assert [
        row.doc_id for row in loaded.keep_identified(docs, min_score=0.01).collect()
    ] == [0]


def test_handles_edge_case_rows(spark, model):
    expected = [
        (1, "THE FRIENDS ARE THERE", "en"),
        (1, "THE FRIENDS ARE THERE", "en"),
        (None, "дети", "ru"),
        (2, "the children " * 1000 + "die Kinder spielen " * 300_000, "de"),
        (3, None, "und"),
        (4, "", "und"),
        (5, "12 + 3 € … 😀", "und"),
    ]
    docs = make_documents_df(spark, [row[:2] for row in expected])
    result = model.predict(docs).collect()
    assert model.languages == ["de", "en", "ru"]
    assert Counter((row.doc_id, row.lang_pred) for row in result) == Counter(
        row[::2] for row in expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in result
    )
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns and Counter(
        row.doc_id for row in identified_df.collect()
    ) == {1: 2, None: 1, 2: 1}
    assert [
        row.text for row in model.keep_identified(docs, languages=["ru"]).collect()
    ] == ["дети"]
    assert model.predict(make_documents_df(spark, [])).collect() == []
    assert [
        row.lang_pred
        for row in model.predict(make_documents_df(spark, [(1, None)])).collect()
    ] == ["und"]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    tied_model = language_id.train(
        create_dataframe(
            spark, LABELLED_SCHEMA, [(1, "abab", "yy"), (2, "abab", "xx")]
        ),
        TRIE.pieces,
        passes=1,
    )
    docs = make_documents_df(spark, [(1, "ab")])
    (row,) = tied_model.predict(docs).collect()
    assert (
        row.lang_pred == "xx"
        and 0.499 < row.score < 0.5
        and tied_model.keep_identified(docs).isEmpty()
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language_id.train(
        create_dataframe(spark, LABELLED_SCHEMA, []), TRIE.pieces
    )
    assert [
        (row.lang_pred, row.score)
        for row in empty_model.predict(make_documents_df(spark, [(1, "a")])).collect()
    ] == [("und", 0)]
