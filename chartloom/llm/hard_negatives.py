"""Hard negative mining: find rows with a different label that score nearly as high against an anchor as a positive.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds split the score range into
disjoint slots, so each candidate belongs to one slot and only the top k per slot need to be kept. A window's top k
are then the first candidates from its own slot and the lower-scoring slots, in descending score order.

The search is exact. Anchors and rows are hash-partitioned into blocks of bounded size, and each pair of blocks (a
tile) is scored in one task. Nothing is broadcast or collected, and frequent labels or vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numbers import is_finite
from chartloom.functions.sql import cols
from chartloom.llm.arrays import from_list_array, group_indices, concat_ranges
from chartloom.llm.corpus import checkpoint_rows
from chartloom.llm.words import find
from chartloom.operators.ordered import top_per_key

# Number of vector components per block, and number of scores a task holds in memory at once.
BLOCK_VALUES = 2**22
SCORES_PER_BATCH = 2**21

_INT64_MAX = 2**63 - 1
# Integer addition in float64 is exact up to twice this value.
_FLOAT64_EXACT_LIMIT = 2**52
_ANCHOR_KEY_COLUMNS = ["vec_id", "row_key"]
_RANKING_ORDER = ["score DESC", "found_id"]
_SORTED_CANDIDATES_EXPR = (
    "sort_array(collect_list(struct(slot, -score, found_id, score)))"
)

# Parallel arrays with one entry per selected candidate: anchor index in the block, slot, row index and score.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
CandidateSelector = Callable[["_Tile", int], Iterator[Candidates]]


def mine_triplets(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine triplets from a table of vec_id, embedding and label, using rows that match `is_anchor` as anchors.

    Each component x is quantised to floor(scale * x), and a row's score is its inner product with the anchor. Rows
    rank by descending score, then ascending id. An anchor's positives are the top `n_positives` rows with the same
    label and a different id. Each is paired with the top `n_negatives` rows of other labels that score within
    `window_percent` of its score, bounds inclusive. Returns anchor_id, positive_id, rank (1-based), negative_id,
    positive_score and negative_score; a positive with an empty window produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Exact duplicates count
    once, while distinct rows that share an id count separately. Shorter or empty vectors are zero-padded. Values
    outside the bigint range are clamped. Other columns are ignored, and empty input returns no rows.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1]
    ):
        raise ValueError(
            "counts must be positive, and the window must ascend from 0 or more"
        )
    rows = checkpoint_rows(
        _quantise_embeddings(embeddings, is_anchor, scale), "vectors"
    )
    grid = _Grid.over(rows, block_values)
    anchors = rows.where("is_anchor")

    top_positives = grid.search(anchors, _select_positives, n_positives)
    low, high = (
        f"cast(best.score AS decimal(20)) * {percent} / 100"
        for percent in window_percent
    )
    bounds_expr = f"{_clamp_to_bigint(f'ceil({low})')} AS low, {_clamp_to_bigint(f'floor({high})')} AS high"
    positives_expr = f"transform({_SORTED_CANDIDATES_EXPR}, best -> struct(best.found_id, best.score, {bounds_expr}))"
    windows = checkpoint_rows(
        top_positives.groupBy(_ANCHOR_KEY_COLUMNS).agg(*cols(positives=positives_expr)),
        "positives",
    )

    anchors_with_bounds = anchors.join(windows, _ANCHOR_KEY_COLUMNS).selectExpr(
        "* EXCEPT (positives)", "positives.low", "positives.high"
    )
    return _merge_slots(
        windows,
        grid.search(anchors_with_bounds, _select_negatives, n_negatives),
        n_negatives,
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the distinct valid rows, with each embedding quantised to an integer `vector`."""
    typed = embeddings.select(
        embeddings["vec_id"].cast("long").alias("vec_id"),
        embeddings["label"].cast("string").alias("label"),
        embeddings["embedding"].cast("array<double>").alias("embedding"),
        is_anchor.alias("is_anchor"),
    )
    return (
        typed.where(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> {is_finite('x')})"
        )
        .groupBy(
            "vec_id",
            "label",
            *cols(vector=f"transform(embedding, x -> floor({scale} * x))"),
        )
        .agg(*cols(is_anchor="bool_or(is_anchor)"))
        .selectExpr("*", "xxhash64(vec_id, label, vector) AS row_key")
    )


def _clamp_to_bigint(expr: str) -> str:
    return f"bigint(least(greatest({expr}, {-_INT64_MAX}), {_INT64_MAX}))"


def _merge_slots(
    windows: DataFrame, candidates: DataFrame, n_negatives: int
) -> DataFrame:
    """Select each window's top negatives from its own slot and the lower-scoring slots, down to its lower bound."""
    top_negatives_expr = (
        f"slice(filter(kept, each -> each.slot >= own_slot), 1, {n_negatives})"
    )
    return (
        windows.join(
            candidates.groupBy(_ANCHOR_KEY_COLUMNS).agg(
                *cols(kept=_SORTED_CANDIDATES_EXPR)
            ),
            _ANCHOR_KEY_COLUMNS,
        )
        .selectExpr("vec_id", "kept", "posexplode(positives) AS (own_slot, positive)")
        .selectExpr(
            "vec_id",
            "positive",
            f"posexplode({top_negatives_expr}) AS (place, negative)",
        )
        .where("negative.score >= positive.low")
        .select(
            *cols(
                anchor_id="vec_id",
                positive_id="positive.found_id",
                rank="place + 1",
                negative_id="negative.found_id",
                positive_score="positive.score",
                negative_score="negative.score",
            )
        )
    )


@dataclass(frozen=True)
class _Grid:
    """The `rows` to search, and the number of blocks that rows and anchors are partitioned into."""

    rows: DataFrame
    n_row_blocks: int
    n_anchor_blocks: int

    @classmethod
    def over(cls, rows: DataFrame, block_values: int) -> "_Grid":
        n_rows, n_anchors, n_dims = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        rows_per_block = max(block_values // ((n_dims or 0) + len(rows.columns)), 1)
        n_anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        min_row_blocks = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / n_anchor_blocks
        )
        return cls(
            rows,
            max(math.ceil(n_rows / rows_per_block), min_row_blocks),
            n_anchor_blocks,
        )

    def search(
        self, anchors: DataFrame, pick: CandidateSelector, limit: int
    ) -> DataFrame:
        """Return found_id and score of the top `limit` rows per anchor and slot. Tiles emit only their local top k."""
        tiled_anchors = self._dealt(
            anchors,
            self.n_anchor_blocks,
            self.n_row_blocks,
            f"own * {self.n_row_blocks} + other",
        )
        tiled_rows = self._dealt(
            self.rows,
            self.n_row_blocks,
            self.n_anchor_blocks,
            f"other * {self.n_row_blocks} + own",
        )
        schema = (
            "vec_id bigint, row_key bigint, slot bigint, found_id bigint, score bigint"
        )
        tiles = tiled_anchors.groupBy("tile").cogroup(tiled_rows.groupBy("tile"))
        candidates = tiles.applyInArrow(
            partial(_search_tile_top_k, pick, limit), schema
        )
        return top_per_key(
            candidates, [*_ANCHOR_KEY_COLUMNS, "slot"], _RANKING_ORDER, limit
        )

    @staticmethod
    def _dealt(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile: str
    ) -> DataFrame:
        """Replicate each row per block of the other side. Tiles are small but compute-heavy, so each gets a task."""
        block_cols = cols(
            own=f"pmod(row_key, {n_blocks})",
            other=f"explode(sequence(0, {n_other_blocks - 1}))",
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        output_cols = cols(
            tile=f"int({tile})",
            **{name: name for name in df.columns if name != "is_anchor"},
        )
        return (
            df.select("*", *block_cols)
            .select(*output_cols)
            .repartitionById(n_blocks * n_other_blocks, F.col("tile"))
        )


class _Tile:
    """An anchor block paired with a row block. Rows are sorted by id, so ties can be broken by the lower index."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        self.anchors, rows = anchors, rows.sort_by("vec_id")
        self.anchor_ids = anchors["vec_id"].to_numpy()
        self.row_ids = rows["vec_id"].to_numpy()
        labels = anchors["label"].unique()
        self.anchor_labels = find(anchors["label"], labels)
        self.row_labels = find(rows["label"], labels)
        flat_vectors = [from_list_array(table["vector"]) for table in (anchors, rows)]
        n_dims = min(sizes.max() for _, sizes in flat_vectors)
        self._whole = [
            _as_matrix(values, sizes, n_dims) for values, sizes in flat_vectors
        ]
        self._doubles = [matrix.astype(np.float64) for matrix in self._whole]
        self._lengths = [np.linalg.norm(matrix, axis=1) for matrix in self._doubles]

    def scores(
        self, anchors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchor indices with their exact scores against all of `rows`."""
        row_vectors = self._doubles[1][rows].T
        row_norms = self._lengths[1][rows]
        batch_size = max(SCORES_PER_BATCH // len(rows), 1)
        for batch in np.split(anchors, range(batch_size, len(anchors), batch_size)):
            products = self._doubles[0][batch] @ row_vectors
            scores = products.clip(
                -_FLOAT64_EXACT_LIMIT, _FLOAT64_EXACT_LIMIT, out=products
            ).astype(np.int64)
            if self._lengths[0][batch].max() * row_norms.max() >= _FLOAT64_EXACT_LIMIT:
                for anchor, row in np.argwhere(
                    np.outer(self._lengths[0][batch], row_norms) >= _FLOAT64_EXACT_LIMIT
                ):
                    exact_score = math.sumprod(
                        self._whole[0][batch[anchor]].tolist(),
                        self._whole[1][rows[row]].tolist(),
                    )
                    scores[anchor, row] = min(max(exact_score, -_INT64_MAX), _INT64_MAX)
            yield batch, scores


def _as_matrix(values: np.ndarray, sizes: np.ndarray, n_dims: int) -> np.ndarray:
    if (sizes == n_dims).all():
        return values.reshape(len(sizes), n_dims)
    matrix = np.zeros((len(sizes), n_dims), np.int64)
    columns = concat_ranges(0, sizes)
    in_bounds = columns < n_dims
    matrix[group_indices(sizes)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _search_tile_top_k(
    pick: CandidateSelector, limit: int, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    candidates = [(np.zeros(0, np.int64),) * 4]
    row_ids = np.zeros(0, np.int64)
    if len(anchors) and len(rows):
        tile = _Tile(anchors, rows)
        candidates = [*candidates, *pick(tile, limit)]
        row_ids = tile.row_ids
    anchor, slot, row, score = map(np.concatenate, zip(*candidates))
    anchor_keys = {name: anchors[name].take(anchor) for name in _ANCHOR_KEY_COLUMNS}
    return pa.table(
        anchor_keys | {"slot": slot, "found_id": row_ids[row], "score": score}
    )


def _select_positives(tile: _Tile, limit: int) -> Iterator[Candidates]:
    """Yield each anchor's top rows with the same label and a different id, in slot 0. Other labels are not scored."""
    n_labels = tile.anchor_labels.max() + 1
    for anchors, rows in zip(
        _group_indices_by_label(tile.anchor_labels, n_labels),
        _group_indices_by_label(tile.row_labels, n_labels),
    ):
        for batch, scores in tile.scores(anchors, rows) if len(rows) else ():
            scores[tile.anchor_ids[batch, None] == tile.row_ids[rows]] = -_INT64_MAX - 1
            kth = max(len(rows) - limit, 0)
            anchor, row = np.nonzero(
                scores
                >= np.partition(scores, kth, axis=1)[:, kth, None].clip(-_INT64_MAX)
            )
            yield _top_k_per_slot(
                (batch[anchor], np.zeros_like(anchor), rows[row], scores[anchor, row]),
                limit,
            )


def _group_indices_by_label(labels: np.ndarray, n_labels: int) -> list[np.ndarray]:
    """Return an array of indices for each label, starting at label 0."""
    order = np.argsort(labels, kind="stable")
    return np.split(order, labels[order].searchsorted(np.arange(n_labels)))[1:]


def _select_negatives(tile: _Tile, limit: int) -> Iterator[Candidates]:
    """Yield each anchor's top rows with a different label, per slot. Slot i lies between upper bounds i and i + 1."""
    (lows, n_windows), (highs, _) = from_list_array(
        tile.anchors["low"]
    ), from_list_array(tile.anchors["high"])
    offsets = np.cumsum(n_windows) - n_windows
    for batch, scores in tile.scores(
        np.arange(len(n_windows)), np.arange(len(tile.row_ids))
    ):
        in_range = (lows[offsets[batch] + n_windows[batch] - 1, None] <= scores) & (
            scores <= highs[offsets[batch], None]
        )
        batch_pos, row = np.nonzero(in_range)
        anchor = batch[batch_pos]
        score = scores[batch_pos, row]
        slot = np.zeros_like(batch_pos)
        for window in range(1, n_windows[batch].max()):
            slot += (window < n_windows[anchor]) & (
                score <= highs.take(offsets[anchor] + window, mode="clip")
            )
        # Of all windows that use a slot, the slot's own has the smallest lower bound.
        is_negative = (tile.anchor_labels[anchor] != tile.row_labels[row]) & (
            score >= lows[offsets[anchor] + slot]
        )
        yield _top_k_per_slot(
            (
                anchor[is_negative],
                slot[is_negative],
                row[is_negative],
                score[is_negative],
            ),
            limit,
        )


def _top_k_per_slot(candidates: Candidates, limit: int) -> Candidates:
    anchor, slot, row, score = candidates
    order = np.lexsort((row, -score, anchor))
    anchor = anchor[order]
    slot = slot[order]
    in_top_k = np.ones(len(order), bool)
    in_top_k[limit:] = (anchor[limit:] != anchor[:-limit]) | (
        slot[limit:] != slot[:-limit]
    )
    return tuple(column[order[in_top_k]] for column in candidates)
