"""Substring deduplication with difference-cover anchors.

A difference cover modulo v is a set of residues whose differences give every residue. For any two positions,
some common shift smaller than v moves both into the cover (Burkhardt and Kärkkäinen, 2003). Two copies of a
window therefore share an anchor, an n-gram v - 1 words shorter than the window, that starts at the same offset
and at a cover position in both. Only anchors are hashed and shuffled across the corpus, and only duplicate
anchors are extended.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.arrays import factorize
from chartloom.llm.parcels import Elements, Routes
from chartloom.llm.repeats import (
    SEED_TYPES,
    prepare_documents,
    extend_seeds_and_remove_repeats,
    build_seeds,
)
from chartloom.llm.words import Words

_ANCHOR_COLUMNS = {
    "anchor": "bigint",
    "seen_twice": "boolean",
    "row_key": "bigint",
    "place": "int",
}


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, period: int = 7, cover: Sequence[int] = (0, 1, 3)
) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and n-grams are matched against the original input.
    Returns one row per input row with doc_id, n_words, n_removed, the removed `spans` and the remaining `text`.
    The choice of `cover` modulo `period` affects performance but never the result.

    Null texts, empty texts and texts shorter than `window` are left intact. Rows that share an id, including exact
    duplicates, are not deduplicated against each other. Rows with a null id are left intact and do not affect
    other rows. Other columns are ignored, and an empty input returns no rows.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    if len({(left - right) % period for left in cover for right in cover}) < period:
        raise ValueError(f"{cover} is no difference cover modulo {period}")
    in_cover = np.isin(np.arange(period), np.mod(cover, period))
    routes = Routes.for_texts(docs)
    anchors = routes.send(
        prepare_documents(docs),
        partial(_hash_anchors, length=window - period + 1, in_cover=in_cover),
        _ANCHOR_COLUMNS,
    )
    seeds = routes.forward(
        anchors,
        partial(_seed_duplicate_windows, period=period),
        SEED_TYPES,
        _flag_duplicate_anchors,
    )
    return extend_seeds_and_remove_repeats(docs, seeds, window, routes)


def _hash_anchors(batch: pa.RecordBatch, length: int, in_cover: np.ndarray) -> Elements:
    """Hash the n-grams that start at cover positions.

    An anchor repeated within the batch is already a known duplicate. Only its first occurrence keeps the hash, to
    match against other batches; the rest are salted so that frequent anchors do not cause partition skew.
    """
    words = Words(batch["text"])
    starts = words.run_starts(length)
    starts = starts[in_cover[words.places[starts] % len(in_cover)]]
    row_keys = batch["row_key"].to_numpy()
    starts = starts[factorize(row_keys)[1][words.rows[starts]]]
    hashes = words.run_hashes(starts, length)
    row_key = row_keys[words.rows[starts]]
    positions = words.places[starts]
    seen_twice = np.zeros(len(starts), bool)
    is_repeat = _flag_duplicate_anchors(hashes, seen_twice)
    keys = np.where(is_repeat, row_key + positions, hashes)
    return {
        "key": keys,
        "anchor": hashes * ~is_repeat,
        "seen_twice": seen_twice,
        "row_key": row_key,
        "place": positions,
    }


def _flag_duplicate_anchors(
    anchor: np.ndarray, seen_twice: np.ndarray, **_: np.ndarray
) -> np.ndarray:
    """Set `seen_twice` in place for anchors that occur more than once.

    Returns a mask of the occurrences after each anchor's first, which need no further comparison.
    """
    group_ids, is_first = factorize(anchor)
    seen_twice |= np.bincount(group_ids)[group_ids] > 1
    return ~is_first


def _seed_duplicate_windows(
    anchor: np.ndarray,
    seen_twice: np.ndarray,
    row_key: np.ndarray,
    place: np.ndarray,
    period: int,
) -> Elements:
    """Build seeds for all windows that contain a duplicate anchor."""
    _flag_duplicate_anchors(anchor, seen_twice)
    return build_seeds(
        row_key[seen_twice], place[seen_twice] - (period - 1), place[seen_twice]
    )
