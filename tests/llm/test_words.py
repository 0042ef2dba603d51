"""Property-based tests comparing the array helpers with pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.arrays import factorize_tuples, slice_by_budget, stable_argsort
from chartloom.llm.parcels import build_parcels
from chartloom.llm.words import Words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
KEYS = st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)
PARTS = st.sampled_from(
    ["a", "A", "\0", "é", "\xa0", " ", " ", "\n", "\x1f", "abcdefg", "abcdefghijklmno"]
)


@deterministic_settings
@given(
    st.lists(st.none() | st.lists(PARTS, max_size=30).map("".join), min_size=1),
    st.integers(1, 3),
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    words = Words(pa.array(texts, pa.string()))
    tokenized = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, tokenized))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for tokens in tokenized for word in tokens
    ]
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in tokenized
        for start in range(len(tokens) - ngram_size + 1)
    ]
    for hash_half in (0, 1):
        hashes = words.run_hashes(
            words.run_starts(ngram_size), ngram_size, hash_half
        ).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


@deterministic_settings
@given(st.lists(st.tuples(KEYS, st.integers(0, 1))))
def test_argsort_and_factorize_match_reference(pairs):
    keys, secondary_keys = np.array(pairs, np.int64).reshape(-1, 2).T
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    codes, is_first = factorize_tuples(keys, secondary_keys)
    assert codes.tolist() == [list(dict.fromkeys(pairs)).index(pair) for pair in pairs]
    assert is_first.tolist() == [
        pairs.index(pair) == index for index, pair in enumerate(pairs)
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_budget(costs):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in slice_by_budget(np.array(costs, np.int64), 10)
    ]
    assert [cost for chunk in chunks for cost in chunk] == costs and all(
        sum(chunk[:-1]) < 10 for chunk in chunks
    )


@deterministic_settings
@given(st.lists(KEYS))
def test_equal_keys_are_assigned_to_same_route(keys):
    parcels = build_parcels(np.array(keys, np.int64), 5, key=np.array(keys, np.int64))
    keys_per_parcel = parcels["key"].to_pylist()
    assert sorted(
        key for parcel_keys in keys_per_parcel for key in parcel_keys
    ) == sorted(keys)
    assert sum(len(set(parcel_keys)) for parcel_keys in keys_per_parcel) == len(
        set(keys)
    ) and set(parcels["route"]) <= set(range(5))
