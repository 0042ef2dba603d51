"""Extend seed matches into duplicate spans and remove them. This is the final stage of both substring deduplicators.

All occurrences of a match are extended together rather than pairwise: each one emits a sliding window at
every position in its seed range, and equal windows are grouped in a single shuffle. The cost is linear in
the amount of duplicated text, even if a third of all documents share a passage.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.arrays import (
    to_list_array,
    range_coverage_mask,
    from_list_array,
    factorize,
    factorize_tuples,
    group_indices,
    splitmix64,
)
from chartloom.llm.corpus import (
    Columns,
    select_keyed_docs,
    map_batches,
    checkpoint_rows,
)
from chartloom.llm.parcels import Elements, Routes
from chartloom.llm.words import Words

# A seed is an inclusive range of word positions in a row where duplicate windows may start.
SEED_TYPES = {"row_key": "bigint", "first": "int", "last": "int"}
_WINDOW_TYPES = dict.fromkeys(["high", "low", "row_key", "doc_id"], "bigint") | {
    "beaten": "boolean",
    "place": "int",
}


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and sort within partitions so that task retries produce the same batches."""
    return (
        select_keyed_docs(docs)
        .where("doc_id IS NOT NULL")
        .sortWithinPartitions("row_key")
    )


def build_seeds(
    row_keys: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> Elements:
    """Build deduplicated seeds matching `SEED_TYPES`, with ranges clipped to the start of the text."""
    keep_mask = (lasts >= 0) & factorize_tuples(
        row_keys ^ splitmix64(firsts), row_keys, lasts.astype(np.int64)
    )[1]
    row_keys = row_keys[keep_mask]
    return {
        "key": row_keys,
        "row_key": row_keys,
        "first": np.maximum(firsts[keep_mask], 0),
        "last": lasts[keep_mask],
    }


def extend_seeds_and_remove_repeats(
    docs: DataFrame, routed_seeds: DataFrame, window: int, routes: Routes
) -> DataFrame:
    """Remove each seeded window of `window` words that also occurs in a document with a smaller id.

    For each input row, returns doc_id, n_words, n_removed, the removed `spans` (first_word, n_words) and the
    remaining `text` with its whitespace preserved. Windows are compared by their 128-bit digests.

    Seeds and duplicates grow with the corpus, so neither is broadcast. Both join the same unfiltered texts with
    `row_key` as the only join key, which lets Spark shuffle the texts once and reuse the exchange.
    """
    texts = select_keyed_docs(docs)
    ranges_schema = "firsts array<int>, lasts array<int>"
    seed_ranges = checkpoint_rows(
        routes.gather(routed_seeds, _merge_ranges, f"row_key bigint, {ranges_schema}"),
        "seeds",
    )
    seeded_texts = texts.join(
        seed_ranges.hint("merge"), "row_key"
    ).sortWithinPartitions("row_key")
    windows = routes.send(
        seeded_texts, partial(_extract_candidate_windows, window=window), _WINDOW_TYPES
    )
    duplicate_windows = routes.forward(
        windows,
        _find_duplicate_windows,
        SEED_TYPES | {"doc_id": "bigint"},
        _combine_duplicate_windows,
    )
    duplicate_ranges = routes.gather(
        duplicate_windows,
        _merge_ranges,
        f"row_key bigint, doc_id bigint, {ranges_schema}",
    )
    duplicate_ranges = duplicate_ranges.withColumnsRenamed(
        {"row_key": "loser_key", "doc_id": "loser_id"}
    )
    # Use BETWEEN because an equality predicate would add doc_id to the shuffle key.
    join_condition = F.expr(
        "row_key = loser_key AND doc_id BETWEEN loser_id AND loser_id"
    )
    return map_batches(
        texts.join(duplicate_ranges.hint("merge"), join_condition, "left"),
        partial(_remove_repeats_batch, window=window),
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " spans array<struct<first_word bigint, n_words bigint>>, text string",
    )


def _merge_ranges(first: np.ndarray, last: np.ndarray, **keys: np.ndarray) -> Columns:
    """Merge overlapping or adjacent word ranges, returning one row per key."""
    group_ids, is_first = factorize_tuples(*keys.values())
    firsts = np.sort(group_ids << 32 | first)
    lasts = np.sort(group_ids << 32 | last)
    has_gap = firsts[1:] > lasts[:-1] + 1
    firsts = firsts[np.append(True, has_gap)]
    lasts = lasts[np.append(has_gap, True)]
    sizes = np.bincount(firsts >> 32)
    range_columns = {
        "firsts": to_list_array(firsts.astype(np.int32), sizes),
        "lasts": to_list_array(lasts.astype(np.int32), sizes),
    }
    return {name: key[is_first] for name, key in keys.items()} | range_columns


def _window_start_mask(batch: pa.RecordBatch, words: Words, window: int) -> np.ndarray:
    """Return a mask of the words that start a full window and fall within one of their row's ranges."""
    (firsts, sizes), (lasts, _) = from_list_array(batch["firsts"]), from_list_array(
        batch["lasts"]
    )
    rows = group_indices(sizes)
    n_windows = np.maximum(words.counts - window + 1, 0)[rows]
    return range_coverage_mask(
        *(
            words.bounds[rows] + np.minimum(bound, n_windows)
            for bound in (firsts, lasts + 1)
        ),
        len(words),
    )


def _combine_duplicate_windows(
    high: np.ndarray,
    low: np.ndarray,
    beaten: np.ndarray,
    row_key: np.ndarray,
    doc_id: np.ndarray,
    **_: np.ndarray,
) -> np.ndarray:
    """Set `beaten` in place for windows that also occur in a document with a smaller id.

    Returns a mask of the windows that need no further comparison: flagged ones and those from duplicate rows.
    """
    beaten |= _has_earlier_duplicate(high, low, doc_id)
    return beaten | ~factorize_tuples(high ^ row_key, row_key)[1]


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    group_ids, is_first = factorize_tuples(high, low)
    min_doc_ids = doc_ids[is_first]
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _extract_candidate_windows(batch: pa.RecordBatch, window: int) -> Elements:
    """Extract the distinct windows that start within each text's seed ranges.

    A window that also occurs under a smaller id in the same batch is a known duplicate (`beaten`). Its key is
    salted and it needs no digest, so the task comparing a passage's copies receives only one document per batch.
    """
    batch = batch.filter(batch["doc_id"].is_valid())
    words = Words(batch["text"])
    starts = np.flatnonzero(_window_start_mask(batch, words, window))
    row_key, doc_id = (
        batch[name].to_numpy()[words.rows[starts]] for name in ("row_key", "doc_id")
    )
    high, low = (words.run_hashes(starts, window, half) for half in (0, 1))
    _, is_first = factorize_tuples(high ^ row_key, row_key)
    starts, row_key, doc_id, high, low = (
        column[is_first] for column in (starts, row_key, doc_id, high, low)
    )

    is_duplicate = _has_earlier_duplicate(high, low, doc_id)
    keys = np.where(is_duplicate, high ^ row_key, high)
    high[is_duplicate] = low[is_duplicate] = 0
    origin = {"row_key": row_key, "doc_id": doc_id, "place": words.places[starts]}
    return {"key": keys, "high": high, "low": low, "beaten": is_duplicate, **origin}


def _find_duplicate_windows(
    high: np.ndarray, low: np.ndarray, beaten: np.ndarray, **origin: np.ndarray
) -> Elements:
    is_duplicate = beaten | _has_earlier_duplicate(high, low, origin["doc_id"])
    row_key, doc_id, position = (
        origin[name][is_duplicate] for name in ("row_key", "doc_id", "place")
    )
    _, is_first = factorize_tuples(row_key ^ splitmix64(position), row_key, doc_id)
    row_key = row_key[is_first]
    doc_id = doc_id[is_first]
    position = position[is_first]
    return {
        "key": row_key,
        "row_key": row_key,
        "doc_id": doc_id,
        "first": position,
        "last": position,
    }


def _remove_repeats_batch(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Remove duplicate spans from a batch. Most texts have none, so their words are counted without hashing."""
    unmatched = batch.filter(batch["firsts"].is_null())
    matched = batch.filter(batch["firsts"].is_valid())
    if len(matched):
        yield _remove_windows(matched, window)
    if len(unmatched):
        yield {
            "doc_id": unmatched["doc_id"],
            "n_words": Words(unmatched["text"]).counts,
            "n_removed": [0] * len(unmatched),
            "spans": [[]] * len(unmatched),
            "text": unmatched["text"],
        }


def _remove_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Remove the windows that start in each row's ranges, along with their other occurrences in the same text."""
    words = Words(batch["text"])
    is_duplicate_start = _window_start_mask(batch, words, window)
    starts = words.run_starts(window)
    starts = starts[from_list_array(batch["firsts"])[1][words.rows[starts]] > 0]
    group_ids, _ = factorize(
        words.run_hashes(starts, window) ^ splitmix64(words.rows[starts])
    )
    starts = starts[np.bincount(group_ids, is_duplicate_start[starts])[group_ids] > 0]

    removed = np.flatnonzero(range_coverage_mask(starts, starts + window, len(words)))
    rows = words.rows[removed]
    span_offsets = np.flatnonzero(np.diff(removed + rows, prepend=-2) > 1)
    span_starts = removed[span_offsets]
    lengths = np.diff(span_offsets, append=len(removed))

    # Remove each span's trailing whitespace too, up to the next word or the end of the text.
    texts = list(words.texts)
    text_ends = words.text_starts[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + lengths],
        text_ends[rows[span_offsets]],
    )
    n_spans = np.bincount(rows[span_offsets], minlength=len(batch))
    span_bounds = np.split(
        np.column_stack([words.starts[span_starts], byte_ends]).ravel(),
        2 * np.cumsum(n_spans),
    )
    for row in np.flatnonzero(n_spans):
        retained_bounds = [
            words.text_starts[row],
            *span_bounds[row].tolist(),
            text_ends[row],
        ]
        texts[row] = b"".join(
            words.data[start:end] for start, end in batched(retained_bounds, 2)
        )
    spans = pa.StructArray.from_arrays(
        [words.places[span_starts], lengths], ["first_word", "n_words"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(rows, minlength=len(batch)),
        "spans": to_list_array(spans, n_spans),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }
