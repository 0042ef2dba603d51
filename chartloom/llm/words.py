"""Vectorised word tokenisation and hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartloom.llm.arrays import group_offsets, group_indices, concat_ranges, splitmix64

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Odd bases of the two rolling hashes, which together make a 128-bit digest.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MAX_SHORT_WORD_BYTES = 15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Repair invalid UTF-8, case-fold, and replace Latin-1, typographic and CJK punctuation with spaces."""
    casefolded = pa.array(
        [text.decode(errors="replace").casefold() for text in text_bytes(texts)],
        pa.large_string(),
    )
    return pc.replace_substring_regex(
        casefolded, r"[\x{A0}\x{A1}«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]", " "
    )


def find(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


class Words:
    """A batch of texts tokenised into words, in order. A word is a sequence of bytes not in `separators`.

    `counts` holds each text's word count and `bounds` the index of its first word. `starts` and `ends` hold
    each word's byte offsets in `data`. `codes` indexes into `vocabulary`, so expensive operations only need
    to run once per distinct word.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        lower_ascii: bool = False,
    ):
        self.texts = text_bytes(texts)
        self.separators = separators
        joined = b" ".join([b"", *self.texts, b" " * _MAX_SHORT_WORD_BYTES])
        self.data = joined.lower() if lower_ascii else joined
        self.text_starts = (
            group_offsets(np.array([len(text) + 1 for text in self.texts], np.int64))
            + 1
        )
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return group_indices(self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy().astype(np.int64)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of every n-gram of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, hash_index: int = 0
    ) -> np.ndarray:
        """Return the 64-bit half of each n-gram's digest selected by `hash_index`.

        The hash depends only on the n-gram's words, not on its position in the batch.
        """
        base = _HASH_BASES[hash_index]
        powers, inverses = (
            np.full(len(self), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.digests[hash_index] * powers, out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )

    @cached_property
    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit hashes per word. A short word's bytes and length fit in 128 bits, so they only need mixing."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
            | sizes.view(np.uint64) << 56
        )
        long = np.flatnonzero(sizes > _MAX_SHORT_WORD_BYTES)
        words = (
            self.data[start:end]
            for start, end in zip(self.starts[long].tolist(), self.ends[long].tolist())
        )
        head[long], tail[long] = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8")
            .reshape(-1, 2)
            .T
        )
        first_hash = splitmix64(head ^ splitmix64(tail).view(np.uint64)).view(np.uint64)
        return first_hash, splitmix64(tail ^ first_hash).view(np.uint64)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self.data.translate(None, self.separators)
        buffers = [
            None,
            pa.py_buffer(group_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
