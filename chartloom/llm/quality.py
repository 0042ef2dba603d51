"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products of those
vectors (Rendle, "Factorization Machines", 2010). The interaction term equals half the difference between the
squared sum and the sum of squares, so scoring is linear in text length and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chartloom.functions.sql import cols, quoted
from chartloom.llm.arrays import (
    to_list_array,
    from_list_array,
    group_sums,
    factorize,
    group_offsets,
    group_indices,
    concat_ranges,
)
from chartloom.llm.corpus import Columns, select_keyed_docs, map_batches, exclude_docs
from chartloom.llm.words import Words

# Byte classes whose frequencies are used as statistics: uppercase letters, digits, punctuation, symbols, newlines.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!#$%&*+<=>@[\\]^_`{|}~",
    b"\n",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 7
# Each statistic in [0, 1] is encoded as this many piecewise linear bins, so its effect can be non-linear.
_N_BINS = 8
_N_DENSE = _N_STATISTICS * _N_BINS


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix: flattened `indexes` and `values`, with the feature count of each row in `sizes`."""

    indexes: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        positions = concat_ranges(group_offsets(self.sizes)[rows], self.sizes[rows])
        return Features(
            self.indexes[positions], self.values[positions], self.sizes[rows]
        )


@dataclass
class FactorisationMachine:
    """A model with a centring offset, a linear weight and a row of latent `factors` for each feature."""

    metadata: Sequence[str]
    bias: float
    centres: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, row_key and `score`, the predicted probability of label 1, for each input row.

        The score depends only on the full text and the `metadata` columns. Null text is treated as empty, and null
        metadata is a separate category. Duplicate rows get the same score, and empty input returns no rows.
        """
        return map_batches(
            _with_metadata_hashes(docs, self.metadata),
            self._score,
            "doc_id bigint, row_key bigint, score double",
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Return the rows that score at least `min_score`, preserving all columns."""
        return exclude_docs(docs, self.score(docs).where(F.col("score") < min_score))

    def margins(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and the sum of value-scaled latent factors for each row."""
        values = features.values - self.centres[features.indexes]
        scaled = self.factors.take(features.indexes, axis=0) * values[:, None]
        factor_sums = group_sums(scaled, features.sizes)
        feature_terms = (
            self.weights[features.indexes] * values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            self.bias
            + group_sums(feature_terms, features.sizes)
            + np.square(factor_sums).sum(axis=1) / 2,
            factor_sums,
        )

    def _score(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        margins, _ = self.margins(
            _extract_features(batch, len(self.weights) - _N_DENSE)
        )
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "score": _sigmoid(margins),
        }


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    buckets: int = 2**14,
    rank: int = 8,
    steps: int = 600,
) -> FactorisationMachine:
    """Train a model on `labels`, a DataFrame of doc_id and a binary `label` (0 or 1).

    Features are extracted on the executors from a hash-based sample of at most `max_examples` labelled documents.
    Only the features are collected for fitting, at most about `buckets` per document. Null labels and ids are
    ignored, multiple labels for an id are averaged, and duplicate ids use the lexicographically smallest text.
    With no training examples, every score is 0.5.
    """
    targets = (
        labels.select(*cols(doc_id="bigint(doc_id)", label="double(label)"))
        .dropna()
        .groupBy("doc_id")
        .agg(*cols(target="avg(label)"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        _with_metadata_hashes(docs, metadata)
        .join(F.broadcast(targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(*cols(row="min(struct(text, metadata))"))
        .select("doc_id", "target", "row.*")
    )
    schema = "doc_id bigint, target double, indexes array<int>, values array<float>"
    sample = (
        map_batches(examples, partial(_build_examples, buckets=buckets), schema)
        .toArrow()
        .sort_by("doc_id")
    )

    n_features = _N_DENSE + buckets
    model = FactorisationMachine(
        tuple(metadata),
        0.0,
        np.zeros(n_features),
        np.zeros(n_features),
        np.zeros((n_features, rank)),
    )
    if len(sample):
        (indexes, sizes), (values, _) = (
            from_list_array(sample[name].combine_chunks())
            for name in ("indexes", "values")
        )
        fit(model, Features(indexes, values, sizes), sample["target"].to_numpy(), steps)
    return model


def fit(
    model: FactorisationMachine,
    examples: Features,
    targets: np.ndarray,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.1,
    l2_penalty: float = 2.0,
) -> None:
    """Minimise log loss in place with seeded mini-batch AdaGrad. The effect of `l2_penalty` shrinks with more examples."""
    rng = np.random.default_rng(0)
    model.centres[:_N_DENSE] = (
        examples.values[examples.indexes < _N_DENSE].reshape(-1, _N_DENSE).mean(axis=0)
    )
    model.bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    params = np.column_stack([model.weights, rng.normal(0, 0.02, model.factors.shape)])
    model.weights, model.factors = params[:, 0], params[:, 1:]
    # Spread each feature's L2 penalty evenly across its occurrences.
    decay = l2_penalty / np.maximum(
        np.bincount(examples.indexes, minlength=len(params)), 1
    )
    grad_sq_sums = np.ones_like(params)
    bias_grad_sq_sum = 1.0
    for _ in range(steps):
        batch_indices = rng.integers(len(targets), size=batch_size)
        batch = examples.take(batch_indices)
        margins, factor_sums = model.margins(batch)
        errors, rows = _sigmoid(margins) - targets[batch_indices], group_indices(
            batch.sizes
        )
        group_ids, is_first = factorize(batch.indexes)
        active_features = batch.indexes[is_first]
        values = batch.values - model.centres[batch.indexes]

        linear_grad = errors[rows] * values
        gradient = np.column_stack(
            [
                np.bincount(group_ids, linear_grad),
                *(np.bincount(group_ids, linear_grad * s[rows]) for s in factor_sums.T),
            ]
        )
        gradient[:, 1:] -= (
            model.factors[active_features]
            * np.bincount(group_ids, linear_grad * values)[:, None]
        )
        gradient += (
            params[active_features]
            * (decay[active_features] * np.bincount(group_ids))[:, None]
        )
        grad_sq_sums[active_features] += np.square(gradient)
        params[active_features] -= (
            learning_rate * gradient / np.sqrt(grad_sq_sums[active_features])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _with_metadata_hashes(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return keyed documents with one hash per metadata column. Numeric values are bucketed on a signed log2 scale."""

    def hash_column(name: str) -> Column:
        value = docs[quoted(name)]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return F.xxhash64(F.lit(name), value.cast("string"))

    return select_keyed_docs(
        docs,
        F.array(*map(hash_column, metadata)).cast("array<bigint>").alias("metadata"),
    )


def _build_examples(batch: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
    features = _extract_features(batch, buckets)
    yield {
        "doc_id": batch["doc_id"],
        "target": batch["target"],
        "indexes": to_list_array(features.indexes.astype(np.int32), features.sizes),
        "values": to_list_array(features.values.astype(np.float32), features.sizes),
    }


def _extract_features(batch: pa.RecordBatch, buckets: int) -> Features:
    """Build features from binned text statistics, L2-normalised hashed words and hashed metadata."""
    words = Words(batch["text"], lower_ascii=True)
    binned_stats = np.clip(
        _compute_text_statistics(words)[:, :, None] * _N_BINS - np.arange(_N_BINS), 0, 1
    )
    word_buckets = (words.digests[0] % buckets).astype(np.int64)
    flat_indices, counts = np.unique(
        words.rows * buckets + word_buckets, return_counts=True
    )
    hashes, n_hashes = from_list_array(batch["metadata"])
    feature_blocks = (
        (*np.divmod(np.arange(binned_stats.size), _N_DENSE), binned_stats.ravel()),
        (
            flat_indices // buckets,
            _N_DENSE + flat_indices % buckets,
            np.sqrt(counts / words.counts[flat_indices // buckets]),
        ),
        (group_indices(n_hashes), _N_DENSE + hashes % buckets, np.ones(len(hashes))),
    )
    rows, indexes, values = map(np.concatenate, zip(*feature_blocks))
    order = np.argsort(rows, kind="stable")
    return Features(indexes[order], values[order], np.bincount(rows))


def _compute_text_statistics(words: Words) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text: byte class frequencies, text and word length, and repetition."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.array([len(text) for text in words.texts])
    n_other_bytes = np.array(
        [
            [len(text.translate(None, byte_class)) for text in words.texts]
            for byte_class in _BYTE_CLASSES
        ]
    )

    def mean_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, n_texts) / n_words

    word_ids, is_new_word = factorize(words.digests[0].view(np.int64) + words.rows)
    bigram_starts = words.run_starts(2)
    trigram_starts = words.run_starts(3)
    _, is_new_trigram = factorize(
        words.run_hashes(trigram_starts, 3) + words.rows[trigram_starts]
    )
    lengths = words.ends - words.starts
    return np.column_stack(
        [
            *np.sqrt((n_bytes - n_other_bytes) / np.maximum(n_bytes, 1)),
            np.log2(words.counts + 1) / 16,
            mean_per_word(words.rows, lengths) / 16,
            mean_per_word(words.rows, (lengths == 2) | (lengths == 3)),
            mean_per_word(words.rows, ~is_new_word),
            mean_per_word(words.rows[trigram_starts], ~is_new_trigram),
            mean_per_word(
                words.rows[bigram_starts],
                word_ids[bigram_starts] == word_ids[bigram_starts + 1],
            ),
            np.sqrt(
                mean_per_word(words.rows, np.bincount(word_ids)[word_ids]) / n_words
            ),
        ]
    )
