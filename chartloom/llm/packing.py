"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the sequence length are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks are hash-partitioned into shards with the same length distribution, and each shard
is packed by one task. Packing tasks receive only chunk lengths, not token ids.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartloom.functions.sql import cols
from chartloom.llm.arrays import (
    from_list_array,
    group_offsets,
    group_indices,
    concat_ranges,
)
from chartloom.llm.corpus import (
    LARGE_BATCH_BYTES,
    Columns,
    select_keyed_docs,
    map_batches,
    checkpoint_rows,
)
from chartloom.llm.words import Words, find

# Approximate number of stems whose tokens are cached per task (about 100 MB).
_STEM_CACHE_SIZE = 1_000_000
_STEMS_PER_CALL = 1000
# A simple word is letters followed by punctuation. Its variants reuse the tokens of its lower-case stem.
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(256)))), "!#$%&*,.:;?"
# Per-word tokenisation is enabled only if it matches full-text tokenisation on this sample.
_PROBE_TEXT = " It's\ta 12  B.\n\n, Déjà, c\v!\f?\r\nSTOP!!! a# b$ c% d& e* f: g; h? "


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns one row per chunk: doc_id, piece (0-based chunk index), start (token offset in the document), length
    and `ids` (little-endian 32-bit integers). Null or empty text yields only `end_id`. Every row is processed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    batch_tokeniser = _BatchTokeniser(
        Path(tokenizer_file).read_text(encoding="utf-8"), capacity, end_id
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts = select_keyed_docs(docs).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return map_batches(
        texts, batch_tokeniser.pieces, schema, batch_bytes=LARGE_BATCH_BYTES
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, chunks_per_shard: int = 200_000
) -> DataFrame:
    """Bin-pack rows by `length`, assigning a `sequence_id` and an `offset` with no gaps between chunks.

    Compared with global packing, sharding adds about one sequence per `chunks_per_shard` chunks. Ties in length
    are broken by input order. Rows whose length is null or not between 1 and `capacity` get nulls in both
    columns. Other columns pass through; an existing `sequence_id` or `offset` is overwritten.
    """
    payload = chunks.drop("sequence_id", "offset")
    rows = checkpoint_rows(
        payload.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        ),
        "pieces",
    )
    lengths = rows.selectExpr("number", "bigint(row.length) AS length").where(
        f"length BETWEEN 1 AND {capacity}"
    )
    n_shards = max(math.ceil(lengths.count() / chunks_per_shard), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("length", "descending"), ("number", "ascending")])
        bins, offsets = np.array(
            list(pack_best_fit(ordered["length"].to_pylist(), capacity)), np.int64
        ).T
        sequence_ids = bins * n_shards + key[0].as_py()
        return pa.table(
            {
                "number": ordered["number"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        lengths.withColumn("shard", F.pmod(F.xxhash64("number"), n_shards))
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    return rows.join(assignments, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed chunks into training rows: sequence_id, concatenated `ids`, and per-chunk doc_ids and lengths."""
    sorted_chunks = packed.groupBy("sequence_id").agg(
        *cols(pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))")
    )
    return sorted_chunks.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def pack_best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the tightest-fitting bin, opening a new one if none fits. Yields (bin, offset).

    Uses a segment tree with one leaf per possible amount of free space. Each node stores the maximum free
    space of any bin in its subtree, so finding and updating a bin takes O(log capacity) time.
    """
    n_leaves = 1 << capacity.bit_length()
    max_free_space = [0] * (2 * n_leaves)
    bins_by_free_space: list[list[int]] = [[] for _ in range(n_leaves)]

    def update_tree(free_space: int) -> None:
        node = n_leaves + free_space
        max_free_space[node] = free_space if bins_by_free_space[free_space] else 0
        while node := node // 2:
            max_free_space[node] = (
                max_free_space[2 * node + 1] or max_free_space[2 * node]
            )

    n_bins = 0
    for length in lengths:
        if max_free_space[1] >= length:
            node = 1
            while node < n_leaves:
                node = 2 * node + (max_free_space[2 * node] < length)
            free_space = node - n_leaves
            bin_id = bins_by_free_space[free_space].pop()
            update_tree(free_space)
        else:
            free_space, bin_id, n_bins = capacity, n_bins, n_bins + 1
        yield bin_id, capacity - free_space
        if free_space > length:
            bins_by_free_space[free_space - length].append(bin_id)
            update_tree(free_space - length)


class _BatchTokeniser:
    """Tokenises batches within one task."""

    def __init__(self, definition: str, capacity: int, end_id: int):
        self.definition = definition
        self.capacity = capacity
        self.end_id = end_id
        self.stems = pa.array([], pa.large_string())
        self.tokens = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_word(self) -> bool:
        """Whether the tokenizer ignores whitespace and case, which allows tokens to be cached per word."""
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    def pieces(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, counts = (self._by_word if self.goes_by_word else self._by_text)(
            batch["text"]
        )
        ids = np.insert(ids, np.cumsum(counts), self.end_id)
        counts = counts + 1
        n_chunks = -(-counts // self.capacity)
        rows = group_indices(n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        lengths = np.minimum(
            counts[rows] - chunk_indices * self.capacity, self.capacity
        )
        buffers = [
            None,
            pa.py_buffer(group_offsets(lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": chunk_indices * self.capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
        }

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.array(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        vocabulary = words.vocabulary.view(pa.large_string())
        suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, _MARKS), "")
        stems = pc.if_else(
            is_simple, pc.ascii_lower(pc.ascii_rtrim(vocabulary, _MARKS)), vocabulary
        )
        cache_indices = self._remember(
            pa.concat_arrays([stems, pc.if_else(is_simple, suffixes, "")])
        )
        ids, sizes = from_list_array(
            self.tokens.take(cache_indices.reshape(2, -1).T.ravel())
        )
        sizes = sizes.reshape(-1, 2).sum(axis=1)
        n_tokens = sizes[words.codes]
        return ids[concat_ranges(group_offsets(sizes)[words.codes], n_tokens)], np.diff(
            group_offsets(n_tokens)[words.bounds]
        )

    def _remember(self, stems: pa.Array) -> np.ndarray:
        """Tokenise and cache any uncached stems, then return the cache index of every input stem."""
        if len(self.stems) > _STEM_CACHE_SIZE:
            self.stems, self.tokens = self.stems[:0], self.tokens[:0]
        cache_indices = find(stems, self.stems)
        misses = stems.filter(cache_indices < 0).dictionary_encode()
        # Lower-case ASCII letters need no normalisation or pre-tokenisation, so pass them directly to the model.
        is_normalised = pc.and_(
            pc.ascii_is_alpha(misses.dictionary), pc.ascii_is_lower(misses.dictionary)
        )
        normalised = misses.dictionary.filter(is_normalised)
        others = misses.dictionary.filter(pc.invert(is_normalised))
        tokenize = self.tokenizer.model.tokenize
        new_tokens = [
            pa.array(
                [
                    [token.id for token in tokenize(stem)]
                    for stem in normalised.to_pylist()
                ],
                self.tokens.type,
            )
        ]
        for stem_batch in batched(others.to_pylist(), _STEMS_PER_CALL):
            encoding = self.tokenizer.encode(
                stem_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(stem_batch) + 1))
            new_tokens.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
            )
        order = np.argsort(~is_normalised.to_numpy(zero_copy_only=False), kind="stable")
        cache_indices[cache_indices < 0] = (
            len(self.stems) + np.argsort(order)[misses.indices.to_numpy()]
        )
        self.stems = pa.concat_arrays([self.stems, normalised, others])
        self.tokens = pa.concat_arrays([self.tokens, *new_tokens])
        return cache_indices
