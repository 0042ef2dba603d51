"""NumPy helpers for ragged arrays, represented as a flat array of values and an array of group sizes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices by cost. A slice may exceed `budget`, but by less than its last element's cost."""
    starts = np.flatnonzero(np.diff(group_offsets(costs)[:-1] // budget, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive rows. Empty groups sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, group_offsets(sizes)[:-1][sizes > 0])
    return sums


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any `[start, stop)` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit keys. Presorting with the index packed into the low bits gives a 5x speedup."""
    index_mask = (1 << len(keys).bit_length()) - 1
    approx_order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as integer codes in order of first appearance. Return the codes and a first-occurrence mask."""
    order = stable_argsort(keys)
    is_run_start = np.ones(len(keys), bool)
    is_first = np.empty(len(keys), bool)
    is_run_start[1:] = np.diff(keys[order]) != 0
    is_first[order] = is_run_start
    codes = np.cumsum(is_first) - 1
    dup_indices = np.flatnonzero(~is_run_start)
    codes[order[dup_indices]] = codes[
        order[
            np.flatnonzero(is_run_start)[dup_indices - np.arange(len(dup_indices)) - 1]
        ]
    ]
    return codes, is_first


def factorize_tuples(
    keys: np.ndarray, *other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `factorize` to composite keys. Optimised for a first column that almost always determines the rest."""
    codes, is_first = factorize(keys)
    for column in other_keys:
        if (column != column[is_first][codes]).any():
            codes, is_first = factorize(codes << 32 | factorize(column)[0])
    return codes, is_first


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers with good avalanche behaviour."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    return (bits ^ (bits >> 31)).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert flat values and group sizes to an Arrow list array."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list array. Null lists are treated as empty."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )
