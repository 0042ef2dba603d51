"""Deduplicate long passages with a sparse suffix array.

Only suffixes that start at minimisers are indexed. A minimiser is the position with the lowest word n-gram hash among
`span` consecutive positions (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Sampling
depends only on content, so all copies of a passage produce the same suffixes. Once Spark has sorted them, each suffix
shares its longest common prefix (LCP) with an adjacent suffix. Matches are then extended to the left and right.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chartloom.llm.corpus import Columns, map_batches
from chartloom.llm.parcels import Elements, Routes
from chartloom.llm.repeats import (
    SEED_TYPES,
    prepare_documents,
    extend_seeds_and_remove_repeats,
    build_seeds,
)
from chartloom.llm.words import Words


def remove_repeats(
    docs: DataFrame, min_words: int = 50, span: int = 32, gram: int = 4
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. For each input row, returns doc_id,
    n_words, n_removed, the removed `spans` and the remaining `text`. About 2 / (`span` + 1) of the suffixes are
    sampled, using hashes of `gram` words; these two parameters affect the cost but never the result.

    Null, empty and shorter texts are unchanged. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id are unchanged and excluded from matching. Other columns
    are ignored, and empty input returns no rows.
    """
    suffix_array = build_suffix_array(docs, min_words, span, gram)
    routes = Routes.for_texts(docs)
    matches = routes.send(
        suffix_array,
        partial(_match_adjacent_suffixes, depth=min_words, span=span),
        SEED_TYPES,
        text="suffix",
    )
    return extend_seeds_and_remove_repeats(docs, matches, min_words, routes)


def build_suffix_array(
    docs: DataFrame, depth: int = 50, span: int = 32, gram: int = 4
) -> DataFrame:
    """Return the minimiser suffixes as (suffix, row_key, place), sorted by their first `depth` words.

    Suffixes are encoded as one hash byte per word, so collisions can lengthen a match but never shorten it.
    Ties are broken by row key and word position, which spreads identical suffixes across partitions to avoid skew.
    """
    if min(span, gram) < 1 or span + gram - 1 > depth:
        raise ValueError("a passage must hold a whole span of grams")
    suffixes = map_batches(
        prepare_documents(docs),
        partial(_extract_minimiser_suffixes, depth=depth, span=span, gram=gram),
        "suffix binary, row_key bigint, place int",
    )
    return suffixes.repartitionByRange(
        "suffix", "row_key", "place"
    ).sortWithinPartitions("suffix", "row_key", "place")


def _extract_minimiser_suffixes(
    batch: pa.RecordBatch, depth: int, span: int, gram: int
) -> Iterator[Columns]:
    """Extract the suffix at the first minimiser of each `depth`-word window, breaking hash ties by leftmost position."""
    batch = batch.take(np.unique(batch["row_key"].to_numpy(), return_index=True)[1])
    words = Words(batch["text"])
    ngram_starts = np.arange(max(len(words) - gram + 1, 0))
    rolling_min = words.run_hashes(ngram_starts, gram) >> 32 << 32 | ngram_starts
    width = 1
    while width < span:
        step = min(width, span - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    minimisers = rolling_min[words.run_starts(depth)] & 0xFFFFFFFF
    starts = minimisers[np.diff(minimisers, prepend=-1) > 0]

    # Zero is reserved as the end-of-text sentinel.
    word_codes = np.append(
        (words.digests[0] % 255 + 1).astype(np.uint8), np.zeros(depth, np.uint8)
    )
    rows = words.rows[starts]
    in_text = np.arange(depth) < (words.bounds[rows + 1] - starts)[:, None]
    encoded_suffixes = sliding_window_view(word_codes, depth)[starts] * in_text
    yield {
        "suffix": pa.Array.from_buffers(
            pa.binary(depth),
            len(starts),
            [None, pa.py_buffer(encoded_suffixes.tobytes())],
        ),
        "row_key": batch["row_key"].to_numpy()[rows],
        "place": words.places[starts],
    }


def _match_adjacent_suffixes(batch: pa.RecordBatch, depth: int, span: int) -> Elements:
    """Compare adjacent sorted suffixes and return the seed ranges where a duplicate passage may start.

    A duplicate starts fewer than `span` words before the suffix and ends within its longest LCP with an adjacent
    suffix. At a batch boundary the adjacent suffix is unknown, so a full match is assumed.
    """
    encoded_suffixes = np.frombuffer(
        b"".join(batch["suffix"].to_pylist()), np.uint8
    ).reshape(-1, depth)
    is_equal = (encoded_suffixes[1:] == encoded_suffixes[:-1]) & (
        encoded_suffixes[1:] > 0
    )
    lcp = np.concatenate(
        [
            [depth],
            np.where(is_equal.all(axis=1), depth, is_equal.argmin(axis=1)),
            [depth],
        ]
    )
    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    is_candidate = max_lcp > depth - span
    positions = batch["place"].to_numpy()[is_candidate]
    return build_seeds(
        batch["row_key"].to_numpy()[is_candidate],
        positions - span + 1,
        positions + max_lcp[is_candidate] - depth,
    )
