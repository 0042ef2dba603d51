"""Exact n-gram Jaccard self-join and near-duplicate clustering using parity sketches.

Each shingle is XORed into one cell of its text's sketch. Shared shingles cancel out, so the number of cells in
which two sketches differ is at most the size of the sets' symmetric difference, which the threshold bounds by
some d. By the pigeonhole principle, any d + 1 cells of one sketch include a cell that matches the other. Texts
are joined on their d + 1 rarest cells (prefix filtering) within size bands, which keeps boilerplate out of the
join. Candidate pairs are then filtered by a Hamming bound on bit sketches and verified against the actual words.

To avoid all-pairs comparison within a bucket, members are first compared with a representative text (the hub),
which connects a near-duplicate cluster in linear time. If a bucket still spans several components, its texts
are sketched again with one cell per shingle. These cells show which text each difference belongs to, so outliers
are pruned without pairwise comparison and only pairs that could still reach the threshold are compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.sql import cols
from chartloom.llm.arrays import (
    to_list_array,
    factorize,
    factorize_tuples,
    group_offsets,
    concat_ranges,
    splitmix64,
)
from chartloom.llm.corpus import (
    Columns,
    select_keyed_docs,
    map_batches,
    checkpoint_rows,
    exclude_docs,
)
from chartloom.llm.parcels import Elements, Routes
from chartloom.llm.words import Words, find, text_bytes
from chartloom.operators.graphs import connected_components
from chartloom.operators.joins import lookup_join

# Band b holds sets of up to 2**b shingles. Smaller sets share the first band, which is wide enough to distinguish them.
_FIRST_BAND = 9
# Cells per allowed difference. The excess over 1 is headroom for skipping empty and common cells.
_CELLS_PER_DIFFERENCE = 1.75
# Per-batch and global frequency thresholds at which a cell is flagged as common and no longer counted.
_COMMON_IN_BATCH, _COMMON_IN_ALL = 16, 10_000

_MEASURES_SCHEMA = "doc_id bigint, row_key bigint, text_key binary, n_shingles bigint, sketches array<struct<id bigint, spare bigint>>"

# Parallel arrays of cell values and their sketch ids.
_Cells = tuple[np.ndarray, np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents into connected components, with an edge wherever Jaccard similarity is at least `threshold`.

    Shingles are distinct n-grams of `shingle_words` words, after splitting on ASCII whitespace and lower-casing
    A-Z. A shorter text forms a single shingle. Returns one row per input row: doc_id, row_key, n_shingles,
    component_id (the cluster's smallest id) and `kept` (whether the row is retained for its cluster).

    Null, empty and blank texts never match. Rows with the same id are evaluated on their own texts, and
    duplicate rows get the same result. Rows with a null id match as usual, but never supply the component_id and
    are kept only if all ids in the cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    rule = _Similarity.of(shingle_words, threshold)
    doc_stats, buckets, sketched = _generate_candidates(docs, rule)
    roots = connected_components(
        _linked(buckets.where("text_key != hub").drop("cell"), sketched, rule).drop(
            "jaccard"
        )
    )
    cross_edges = _find_cross_component_edges(
        _find_unresolved_members(_with_root(buckets, roots)).join(sketched, "text_key"),
        sketched,
        rule,
    )
    if not cross_edges.isEmpty():
        roots = connected_components(roots.union(cross_edges.drop("jaccard")))
    clustered = _with_root(doc_stats, roots)
    canonical_docs = clustered.groupBy("root").agg(
        *cols(leader="min(struct(doc_id IS NULL, doc_id, row_key))")
    )
    return lookup_join(clustered, canonical_docs, ["root"]).selectExpr(
        "doc_id",
        "row_key",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, leader.doc_id) AS component_id",
        "n_shingles = 0 OR (doc_id <=> leader.doc_id AND row_key = leader.row_key) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns."""
    return exclude_docs(
        docs, cluster_near_duplicates(docs, shingle_words, threshold).where("NOT kept")
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (see `cluster_near_duplicates`) and a document-to-text mapping.

    Pairs have text_key, other_key and `jaccard`; the mapping has doc_id, text_key and n_shingles. Exact duplicates
    are not expanded into pairs, but near-duplicates are, so prefer clustering when clusters can be very large.
    """
    rule = _Similarity.of(shingle_words, threshold)
    doc_stats, _, sketched = _generate_candidates(docs, rule)
    edges = _find_cross_component_edges(
        sketched.withColumn("root", F.col("text_key")), sketched, rule
    )
    return edges, doc_stats.select("doc_id", "text_key", "n_shingles")


def _generate_candidates(
    docs: DataFrame, rule: "_Similarity"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the pigeonhole join and return per-row statistics, buckets, and candidate texts with their bit sketches."""
    texts = select_keyed_docs(docs).withColumn(
        "text_key", F.expr("substr(unhex(sha2(text, 256)), 1, 16)")
    )
    doc_stats = checkpoint_rows(
        map_batches(texts, rule.measures, _MEASURES_SCHEMA), "measures"
    )
    texts = texts.select("text_key", "text")
    # Checkpoint eagerly to release the largest shuffle before the next ones are written.
    shared_cells = checkpoint_rows(
        _find_shared_cells(texts, rule.offered_cells), "shared-cells"
    )
    buckets = checkpoint_rows(_build_prefix_buckets(shared_cells, doc_stats), "buckets")
    candidates = lookup_join(
        texts, buckets.select("text_key").distinct(), ["text_key"], "inner"
    ).dropDuplicates(["text_key"])
    sketched = map_batches(
        candidates,
        rule.bit_sketches,
        "text_key binary, text string, size bigint, bits array<bigint>",
    )
    return doc_stats, buckets, checkpoint_rows(sketched, "sketches")


def _find_cross_component_edges(
    texts: DataFrame, sketched: DataFrame, rule: "_Similarity"
) -> DataFrame:
    """Return all similar pairs with different `root` values among `texts`, a subset of `sketched`."""
    texts = checkpoint_rows(
        texts.drop("bits").withColumn("id", F.monotonically_increasing_id()),
        "undecided",
    )
    return _linked(
        _prefix_filter_pairs(_find_shared_cells(texts, rule.single_cells), texts, rule),
        sketched,
        rule,
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots.toDF("text_key", "root"), ["text_key"])
    return joined.withColumn("root", F.coalesce("root", "text_key"))


def _find_shared_cells(
    texts: DataFrame, extract_cells: Callable[[pa.RecordBatch], _Cells]
) -> DataFrame:
    """Return each sketch's `id` and the `cells` it shares with other sketches, most frequent first.

    All sketches use the same global ordering, by frequency and then by value. This guarantees that the rarest
    cell shared by two similar texts is among the d + 1 rarest of both.
    """
    routes = Routes.for_texts(texts)
    cell_types = {"cell": "bigint", "sketch": "bigint"}
    sorted_texts = texts.sortWithinPartitions("text_key")
    by_cell = routes.send(
        sorted_texts,
        lambda batch: _salt_common_cells(*extract_cells(batch)),
        cell_types | {"common": "boolean"},
    )
    combiner = partial(_combine_common_cells, least_copies=_COMMON_IN_ALL)
    by_sketch = routes.forward(
        by_cell, _count_cell_frequencies, cell_types | {"holders": "int"}, combiner
    )
    return routes.gather(
        by_sketch, _sort_cells_by_frequency, "id bigint, cells array<bigint>"
    )


def _salt_common_cells(cell: np.ndarray, sketch: np.ndarray) -> Elements:
    """Salt the shuffle key for all but one occurrence of each common cell to avoid partition skew."""
    common = np.zeros(len(cell), bool)
    needs_salt = _combine_common_cells(cell, common, _COMMON_IN_BATCH)
    return {
        "key": np.where(needs_salt, cell ^ sketch, cell),
        "cell": cell,
        "sketch": sketch,
        "common": common,
    }


def _combine_common_cells(
    cell: np.ndarray, common: np.ndarray, least_copies: int, **_: np.ndarray
) -> np.ndarray:
    """Flag common cells in place and return a mask of their repeats, which need no further aggregation."""
    group, is_first = factorize(cell)
    common |= (
        np.bincount(group, np.where(common, least_copies, 1))[group] >= least_copies
    )
    return common & ~is_first


def _count_cell_frequencies(
    cell: np.ndarray, sketch: np.ndarray, common: np.ndarray
) -> Elements:
    """Return cells that are common or occur in multiple texts, with their frequencies, keyed by sketch id."""
    group, _ = factorize(cell)
    is_repeated = (np.bincount(group)[group] > 1) | common
    cell = cell[is_repeated]
    sketch = sketch[is_repeated]
    common = common[is_repeated]
    group = group[is_repeated]
    _combine_common_cells(cell, common, _COMMON_IN_ALL)
    _, is_first = factorize_tuples(cell ^ sketch, sketch)
    holders = np.where(common, _COMMON_IN_ALL, np.bincount(group[is_first])[group])
    is_shared = is_first & (holders > 1)
    return {
        "key": sketch[is_shared],
        "cell": cell[is_shared],
        "sketch": sketch[is_shared],
        "holders": holders[is_shared],
    }


def _sort_cells_by_frequency(
    cell: np.ndarray, sketch: np.ndarray, holders: np.ndarray
) -> Columns:
    distinct = np.flatnonzero(factorize_tuples(cell ^ sketch, sketch)[1])
    order = distinct[np.lexsort((cell[distinct], -holders[distinct], sketch[distinct]))]
    ids, sizes = np.unique(sketch[order], return_counts=True)
    return {"id": ids, "cells": to_list_array(cell[order], sizes)}


def _build_prefix_buckets(shared_cells: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Bucket texts that share one of their d + 1 rarest cells, returning cell, text_key and `hub`.

    The hub is the bucket's representative: the member with the most shared prefix cells relative to its size.
    """
    # Each id maps to one text unless ids collide. Grouping by id alone lets the join reuse the partitioning.
    sketches = doc_stats.selectExpr("text_key", "n_shingles", "inline(sketches)")
    owners = sketches.groupBy("id").agg(
        *cols(owners="collect_set(struct(hex(text_key) AS owner, n_shingles, spare))")
    )
    members = (
        shared_cells.join(owners, "id")
        .selectExpr("cells", "inline(owners)")
        .withColumn("text_key", F.unhex("owner"))
        .select(
            "text_key",
            *cols(
                rare="slice(cells, int(spare) + 1, size(cells))",
                sharing="size(rare) / n_shingles",
            ),
        )
        .selectExpr("explode(rare) AS cell", "text_key", "sharing")
    )
    hubs = members.groupBy("cell").agg(
        *cols(hub="max(struct(sharing, text_key)).text_key", n_members="count(*)")
    )
    return lookup_join(members, hubs.where("n_members > 1"), ["cell"], "inner").select(
        "cell", "text_key", "hub"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the text_key and root of texts in buckets that still span multiple components."""
    unresolved = (
        members.groupBy("cell")
        .agg(*cols(mixed="min(root) != max(root)"))
        .where("mixed")
    )
    return (
        lookup_join(members, unresolved, ["cell"], "left_semi")
        .groupBy("text_key")
        .agg(*cols(root="min(root)"))
    )


def _prefix_filter_pairs(
    shared_cells: DataFrame, texts: DataFrame, rule: "_Similarity"
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix and positional filtering on single-shingle cells.

    If a cell is a pair's rarest match, the overlap is at most either text's `rest`: the count of that cell and
    the more frequent ones. Size is part of the join key and a bucket's largest component appears on only one
    side of the join, so pairs that these bounds rule out are never materialised.
    """
    members = (
        shared_cells.join(texts.drop("text"), "id")
        .selectExpr("text_key", "size", "root", "posexplode(cells) AS (commoner, cell)")
        .selectExpr("cell", "text_key", "size", "root", "commoner + 1 AS rest")
        .where(rule.reachable("rest", "size + rest"))
    )
    members = checkpoint_rows(members, "open-buckets")
    unresolved = (
        members.groupBy("cell", "root", "size")
        .count()
        .groupBy("cell")
        .agg(
            *cols(
                largest="max(struct(count, root)).root",
                sizes="collect_set(size)",
                mixed="min(root) != max(root)",
            )
        )
        .where("mixed")
    )
    compatible_sizes = f"filter(sizes, partner -> {rule.reachable('least(rest, partner)', 'size + partner')})"
    others = lookup_join(
        members, unresolved, ["cell"], "inner", "root != largest"
    ).select(
        "cell",
        "largest",
        *cols(
            other_key="text_key",
            other_size="size",
            other_root="root",
            size=f"explode({compatible_sizes})",
        ),
    )
    join_condition = f"(root = largest OR root < other_root) AND {rule.reachable('rest', 'size + other_size')}"
    pairs = lookup_join(members, others, ["cell", "size"], "inner", join_condition)
    return pairs.selectExpr(
        "least(text_key, other_key)", "greatest(text_key, other_key)"
    )


def _linked(pairs: DataFrame, sketched: DataFrame, rule: "_Similarity") -> DataFrame:
    """Return the candidate pairs that meet the threshold. Texts are fetched only for pairs within the Hamming bound."""
    # If one sketch is twice as wide as the other, XOR its halves to get the equivalent narrower sketch.
    width = "least(size(bits), size(other_bits))"
    diff_bits = f"bits[i] ^ other_bits[i] ^ coalesce(get(bits, i + {width}), get(other_bits, i + {width}), 0)"
    distance = f"aggregate(sequence(0, {width} - 1), 0L, (total, i) -> total + bit_count({diff_bits}))"
    max_overlap = f"(size + other_size - {distance}) div 2"
    others = sketched.toDF("other_key", "other_text", "other_size", "other_bits")
    with_left_sketch = lookup_join(
        pairs.toDF("text_key", "other_key").distinct(),
        sketched.drop("text"),
        ["text_key"],
        "inner",
    )
    candidates = lookup_join(with_left_sketch, others, ["other_key"], "inner").where(
        f"greatest(size(bits), size(other_bits)) > 2 * {width} OR {rule.reachable(max_overlap, 'size + other_size')}"
    )
    text_pairs = lookup_join(
        candidates.select("text_key", "other_key", "other_text"),
        sketched,
        ["text_key"],
        "inner",
    )
    edges = map_batches(
        text_pairs.drop("size", "bits"),
        rule.verified,
        "text_key binary, other_key binary, jaccard double",
    )
    return checkpoint_rows(edges, "links")


class _Sketches(NamedTuple):
    """Parity sketches for the `rows` in one band, with each cell's position hashed into its value.

    `offered` masks the cells eligible for the prefix. Empty cells sort last, so they are included only when needed
    to reach d + 1. `spare` is the number of eligible cells that may be skipped. A collision in `ids` is harmless,
    as it only makes both texts keep more cells.
    """

    rows: np.ndarray
    ids: np.ndarray
    cells: np.ndarray
    offered: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class _Similarity:
    """Batch shingling, sketching and verification for a Jaccard threshold of `numerator` / `denominator`."""

    shingle_words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Similarity":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(10_000).as_integer_ratio(),
        )

    def reachable(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for whether two sets sharing `overlap` shingles meet the threshold."""
        return f"{self.denominator + self.numerator}L * ({overlap}) >= {self.numerator}L * ({total_size})"

    def _most_differences(self, total_size):
        return (
            total_size
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the shingle count per text."""
        words = Words(texts, lower_ascii=True)
        lengths = np.clip(words.counts, 1, self.shingle_words)
        starts = concat_ranges(words.bounds[:-1], words.counts - lengths + 1)
        rows = words.rows[starts]
        hashes = words.run_hashes(starts, lengths[rows])
        _, is_first = factorize(hashes + rows)
        return hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))

    def _sketches(
        self, batch: pa.RecordBatch, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator["_Sketches"]:
        """For each band, yield sketches of the texts that belong to it or could match a larger text in it."""
        max_match_size = sizes * self.denominator // self.numerator
        min_band, max_band = (
            np.maximum(_ceil_log2(size), _FIRST_BAND)
            for size in (sizes, max_match_size)
        )
        short_keys = np.frombuffer(b"".join(batch["text_key"].to_pylist()), "<i8")[::2]
        for band in range(_FIRST_BAND, max_band.max() + 1):
            rows = np.flatnonzero((sizes > 0) & (min_band <= band) & (band <= max_band))
            width = int(_CELLS_PER_DIFFERENCE * self._most_differences(2 << band)) + 1
            shingles = hashes[concat_ranges(group_offsets(sizes)[rows], sizes[rows])]
            cells = np.zeros((len(rows), width), np.int64)
            slots = np.repeat(np.arange(len(rows)) * width, sizes[rows]) + (
                (shingles & 0x7FFFFFFF) * width >> 31
            )
            np.bitwise_xor.at(cells.reshape(-1), slots, shingles)

            prefix_lengths = (
                self._most_differences(
                    sizes[rows] + np.minimum(max_match_size[rows], 1 << band)
                )
                + 1
            )
            is_eligible = cells != 0
            n_spare = is_eligible.sum(axis=1) - prefix_lengths
            for row in np.flatnonzero(n_spare < 0):
                is_eligible[row, np.flatnonzero(~is_eligible[row])[: -n_spare[row]]] = (
                    True
                )
            cell_keys = cells ^ splitmix64(np.arange(width) + (band << 40))
            yield _Sketches(
                rows,
                short_keys[rows] + band,
                cell_keys,
                is_eligible,
                np.maximum(n_spare, 0),
            )

    def measures(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Compute each text's shingle count, plus the id and spare cell count of each of its sketches."""
        hashes, sizes = self._shingles(batch["text"])
        bands = [
            (band.rows, band.ids, band.spare)
            for band in self._sketches(batch, hashes, sizes)
        ]
        rows, ids, n_spare = map(np.concatenate, zip(*bands))
        sketches = pa.StructArray.from_arrays([ids, n_spare], ["id", "spare"]).take(
            np.argsort(rows, kind="stable")
        )
        sketches_per_text = to_list_array(
            sketches, np.bincount(rows, minlength=len(batch))
        )
        yield dict(
            zip(batch.column_names, batch.columns),
            n_shingles=sizes,
            sketches=sketches_per_text,
        )

    def offered_cells(self, batch: pa.RecordBatch) -> _Cells:
        batch = batch.take(find(batch["text_key"].unique(), batch["text_key"]))
        bands = [
            (band.cells[band.offered], np.repeat(band.ids, band.offered.sum(axis=1)))
            for band in self._sketches(batch, *self._shingles(batch["text"]))
        ]
        return tuple(map(np.concatenate, zip(*bands)))

    def single_cells(self, batch: pa.RecordBatch) -> _Cells:
        """Return one cell per distinct shingle, paired with the id of its text."""
        hashes, sizes = self._shingles(batch["text"])
        return hashes, np.repeat(batch["id"].to_numpy(), sizes)

    def bit_sketches(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Build parity sketches with four to eight bits per shingle, where each shingle flips one bit."""
        hashes, sizes = self._shingles(batch["text"])
        widths = np.maximum(4 << _ceil_log2(sizes), 64)
        slots = np.repeat(group_offsets(widths)[:-1], sizes) + (
            hashes >> 32 & np.repeat(widths - 1, sizes)
        )
        parity = np.zeros(widths.sum(), np.uint8)
        np.bitwise_xor.at(parity, slots, 1)
        bits = to_list_array(np.packbits(parity).view("<i8"), widths // 64)
        yield {
            "text_key": batch["text_key"],
            "text": batch["text"],
            "size": sizes,
            "bits": bits,
        }

    def verified(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Compute exact Jaccard similarity on unhashed shingles and keep the pairs that meet the threshold."""

        def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        shingle_sets = (
            map(extract_shingles, text_bytes(batch[name]))
            for name in ("text", "other_text")
        )
        overlap, total_size = np.array(
            [
                (len(left & right), len(left) + len(right))
                for left, right in zip(*shingle_sets)
            ]
        ).T
        scored = batch.append_column(
            "jaccard", pa.array(overlap / (total_size - overlap))
        )
        yield scored.filter(
            self.denominator * overlap >= self.numerator * (total_size - overlap)
        )


def _ceil_log2(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest b such that size <= 2**b, for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
