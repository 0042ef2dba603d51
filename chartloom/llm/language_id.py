"""Language identification with unigram language models over a fixed subword vocabulary.

Each language has its own probability for every subword piece. The likelihood of a text is the sum over all of its
segmentations, which the forward algorithm computes in linear time (Kudo, "Subword Regularization", 2018).
Pieces never cross word boundaries, so the likelihood factorises over words and each distinct word is scored once.
Training runs expectation maximisation (EM) as Spark jobs and never changes the vocabulary.

An extra background model with uniform probabilities represents unknown languages. Text in an unseen script, or
random letters, is more likely under the background model than under any trained language, so it gets a low score.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartloom.functions.sql import cols, literal
from chartloom.llm.arrays import (
    factorize,
    group_offsets,
    group_indices,
    concat_ranges,
    slice_by_budget,
)
from chartloom.llm.corpus import (
    LARGE_BATCH_BYTES,
    Columns,
    select_keyed_docs,
    map_batches,
    checkpoint_rows,
    exclude_docs,
)
from chartloom.llm.words import Words, find, normalise_texts

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# The model is shipped to every task. With 32,000 pieces, this many languages take 64 MB.
MAX_LANGUAGES = 500

_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01
# Prior odds that a text is in none of the trained languages.
_UNKNOWN_LANGUAGE_ODDS = 0.01
# Interval in bytes at which a word's forward probabilities are rescaled to avoid floating-point underflow.
_RESCALE_EVERY = 24
# Size budget for one lattice, in bytes times languages.
_LATTICE_CELLS = 500_000


def read_pieces(model_file: str) -> list[bytes]:
    """Read the case-folded, alphabetic pieces of a SentencePiece model. A leading space marks the start of a word."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(model.vocab_size())
    ]
    return [
        piece.encode()
        for piece in pieces
        if piece == piece.casefold() and piece.removeprefix(" ").isalpha()
    ]


class PieceTrie:
    """A trie of subword pieces. Includes all single bytes as a fallback, so every word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        self.lengths = np.array([len(piece) for piece in self.pieces])
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(1, len(piece) + 1)
            }
        )
        node_ids = {b"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self.branches = pa.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes],
            pa.int64(),
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class Lattice:
    """A segmentation lattice for a batch of words of any length. Nodes are byte boundaries and edges are pieces.

    Edges are sorted by depth, their start offset within the word. Edges at the same depth have distinct end nodes,
    so they can be processed in one vectorised step.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        self.sizes = pc.binary_length(words).to_numpy() + 1
        data = np.frombuffer(b" " + b" ".join(words.to_pylist()), np.uint8)
        depths = concat_ranges(0, self.sizes)
        word_indices = group_indices(self.sizes)
        self.first_nodes = group_offsets(self.sizes + 1)[:-1]
        self.last_nodes = self.first_nodes + self.sizes
        remaining_bytes = self.sizes[word_indices] - depths

        edges = []
        starts = np.arange(len(data))
        states = np.full(len(data), -1)
        while len(starts):
            states = find(states * 256 + data[starts + len(edges)], trie.branches)
            matches = np.flatnonzero((states >= 0) & (trie.piece_at[states] >= 0))
            edges.append((starts[matches], trie.piece_at[states[matches]]))
            is_active = (states >= 0) & (remaining_bytes[starts] > len(edges))
            starts = starts[is_active]
            states = states[is_active]
        self.reach, (offsets, pieces) = np.arange(len(edges)), map(
            np.concatenate, zip(*edges)
        )
        order = np.argsort(
            depths[offsets].astype(np.min_scalar_type(self.sizes.max())), kind="stable"
        )
        self.pieces = pieces[order]
        self.starts = (offsets + word_indices[offsets])[order]
        self.ends = self.starts + trie.lengths[self.pieces]
        self.bounds = group_offsets(np.bincount(depths[offsets]))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given probabilities of shape (pieces, languages)."""
        forward, rescalings = self._forward(probabilities)
        log_probs = np.log(forward[self.last_nodes])
        for word_indices, _, scales in rescalings.values():
            log_probs[word_indices] += np.log(scales[:, 0])
        return log_probs

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece for one language with the forward-backward algorithm."""
        forward, rescalings = self._forward(probabilities)
        backward = np.zeros_like(forward)
        edge_backward = np.empty(len(self.pieces))
        backward[self.last_nodes] = word_counts / forward[self.last_nodes]
        for depth in reversed(range(len(self.bounds) - 1)):
            edge_slice = slice(self.bounds[depth], self.bounds[depth + 1])
            edge_backward[edge_slice] = (
                probabilities[self.pieces[edge_slice]] * backward[self.ends[edge_slice]]
            )
            np.add.at(backward, self.starts[edge_slice], edge_backward[edge_slice])
            if depth in rescalings:
                _, nodes, scales = rescalings[depth]
                backward[nodes] /= scales
        return np.bincount(
            self.pieces, forward[self.starts] * edge_backward, len(probabilities)
        )

    def _forward(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, ...]]]:
        """Return each node's forward sum and the rescalings applied, as {depth: (words, nodes, scale factors)}."""
        sums = np.zeros((self.last_nodes[-1] + 1, *weights.shape[1:]))
        rescalings = {}
        sums[self.first_nodes], words = 1, np.arange(len(self.sizes))
        for depth, (begin, end) in enumerate(pairwise(self.bounds)):
            if depth and depth % _RESCALE_EVERY == 0:
                words = words[self.sizes[words] > depth]
                nodes = np.minimum(
                    self.first_nodes[words, None] + depth + self.reach,
                    self.last_nodes[words, None],
                )
                rescalings[depth] = (
                    words,
                    nodes,
                    (scales := sums[nodes].max(axis=1, keepdims=True)),
                )
                sums[nodes] /= scales
            starts = self.starts[begin:end]
            ends = self.ends[begin:end]
            pieces = self.pieces[begin:end]
            sums[ends] = sums.take(ends, axis=0) + sums.take(
                starts, axis=0
            ) * weights.take(pieces, axis=0)
        return sums, rescalings


@dataclass(frozen=True)
class LanguageModel:
    """Unigram `probabilities` of shape (pieces, languages), with `priors` from the training label frequencies."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        (row,) = spark.read.parquet(path).toArrow().to_pylist()
        probabilities = np.array(row["probabilities"], np.float32).reshape(
            len(row["pieces"]), -1
        )
        return cls(
            PieceTrie(row["pieces"]),
            row["languages"],
            np.array(row["priors"]),
            probabilities,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet for reuse on unlabelled corpora."""
        fields = {
            "pieces": self.trie.pieces,
            "languages": self.languages,
            "priors": self.priors,
        }
        schema = "pieces array<binary>, languages array<string>, priors array<double>, probabilities array<float>"
        table = pa.Table.from_pylist(
            [fields | {"probabilities": self.probabilities.ravel()}]
        )
        spark.createDataFrame(table, schema).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, row_key, the most likely language (`lang_pred`) and its posterior (`score`) for each row.

        Prediction uses the full text and no other column. The score is near 0 if no language fits. If the text is
        null or has no letters, or the model has no languages, the result is `und` with a score of 0. Ties go to the
        first language by name. Empty input returns no rows.
        """
        texts = select_keyed_docs(docs).selectExpr(
            "*", r"text RLIKE '\\p{L}' AS has_letter"
        )
        schema = "doc_id bigint, row_key bigint, lang_pred string, score double"
        return map_batches(texts, self._predict, schema, batch_bytes=LARGE_BATCH_BYTES)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, languages: Sequence[str] = ()
    ) -> DataFrame:
        """Filter to rows whose predicted language scores at least `min_score` and is in `languages`, if given.

        All columns are preserved. A model with no languages logs a warning and drops only texts without letters.
        """
        if not self.languages:
            log.warning(
                "no language was learned, so no document is dropped for its language"
            )
            return docs.where(docs["text"].cast("string").rlike(r"\p{L}"))
        is_allowed = (
            F.col("lang_pred").isin(*languages)
            if languages
            else F.col("lang_pred") != UNDETERMINED
        )
        return exclude_docs(
            docs, self.predict(docs).where(~is_allowed | (F.col("score") < min_score))
        )

    def _predict(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        lang_ids = np.full(len(batch), len(self.languages))
        scores = np.zeros(len(batch))
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        if self.languages:
            logits = self._log_likelihoods(batch["text"])[has_letter] + np.log(
                [*self.priors, _UNKNOWN_LANGUAGE_ODDS]
            )
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            lang_ids[has_letter], scores[has_letter] = logits[:, :-1].argmax(
                axis=1
            ), odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "lang_pred": predictions,
            "score": scores,
        }

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages + 1).

        The last column is the background model, an equal mixture of uniform distributions over pieces and bytes.
        """
        background_probs = (
            1 / len(self.trie.pieces) + (self.trie.lengths == 1) / 256
        ) / 2
        probabilities = np.column_stack([self.probabilities, background_probs])
        words = Words(normalise_texts(texts), _NON_LETTERS)
        totals = np.zeros((probabilities.shape[1], len(texts)))
        for chunk in slice_by_budget(
            pc.binary_length(words.vocabulary).to_numpy(),
            _LATTICE_CELLS // len(self.languages),
        ):
            word_log_probs = Lattice(
                words.vocabulary[chunk], self.trie
            ).log_likelihoods(probabilities)
            chunk_indices = np.flatnonzero(
                (chunk.start <= words.codes) & (words.codes < chunk.stop)
            )
            rows, codes = (
                words.rows[chunk_indices],
                words.codes[chunk_indices] - chunk.start,
            )
            totals += [
                np.bincount(rows, lang_log_probs[codes], len(texts))
                for lang_log_probs in word_log_probs.T
            ]
        return totals.T


def train(
    labelled_docs: DataFrame,
    pieces: Sequence[bytes],
    docs_per_language: int = 2000,
    passes: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the `text` and `lang` columns of labelled documents.

    Each language is trained on a hash-based sample of about `docs_per_language` documents, or all if it has fewer.
    Rows with a null `lang` or no letters are ignored. If no rows remain, or the `lang` column is missing, the model
    has no languages.
    """
    lang = labelled_docs["lang"] if "lang" in labelled_docs.columns else F.lit(None)
    examples = select_keyed_docs(
        labelled_docs, lang.cast("string").alias("lang")
    ).where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    trie = PieceTrie(pieces)
    n_docs = np.array(list(doc_counts.values()))
    uniform = np.full(
        (len(trie.pieces), len(doc_counts)), 1 / len(trie.pieces), np.float32
    )
    model = LanguageModel(trie, list(doc_counts), n_docs / n_docs.sum(), uniform)
    if not doc_counts:
        return model

    sample = examples.selectExpr(
        "*", f"array_position({literal(list(doc_counts))}, lang) - 1 AS language"
    ).where(
        f"pmod(row_key, {literal(list(doc_counts.values()))}[int(language)]) < {docs_per_language}"
    )
    partial_counts = map_batches(
        sample.select("text", "language"),
        _count_words,
        "language bigint, word binary, n bigint",
    )
    word_counts = checkpoint_rows(
        partial_counts.groupBy("language", "word").agg(*cols(n="sum(n)")), "word-counts"
    )
    for _ in range(passes):
        expected_counts = map_batches(
            word_counts,
            partial(_compute_expected_counts, model=model),
            "piece int, language int, n double",
            "word",
        )
        totals = expected_counts.groupBy("piece", "language").sum("n").toArrow()
        piece_ids, lang_ids, counts = (column.to_numpy() for column in totals.columns)
        probabilities = _SMOOTHING * uniform
        probabilities[piece_ids, lang_ids] += (
            (1 - _SMOOTHING) * counts / np.bincount(lang_ids, counts)[lang_ids]
        )
        model = replace(model, probabilities=probabilities)
    return model


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words(normalise_texts(batch["text"]), _NON_LETTERS)
    lang_ids = batch["language"].to_numpy()[words.rows]
    group_ids, is_first = factorize(words.codes * MAX_LANGUAGES + lang_ids)
    distinct_words = words.vocabulary.take(words.codes[is_first])
    yield {
        "language": lang_ids[is_first],
        "word": distinct_words,
        "n": np.bincount(group_ids),
    }


def _compute_expected_counts(
    batch: pa.RecordBatch, model: LanguageModel
) -> Iterator[Columns]:
    for lang_id in batch["language"].unique().to_pylist():
        lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
        counts = sum(
            Lattice(lang_batch["word"][chunk], model.trie).expected_counts(
                model.probabilities[:, lang_id], lang_batch["n"][chunk].to_numpy()
            )
            for chunk in slice_by_budget(
                pc.binary_length(lang_batch["word"]).to_numpy(), _LATTICE_CELLS
            )
        )
        piece_ids = np.flatnonzero(counts)
        yield {
            "piece": piece_ids,
            "language": np.full(len(piece_ids), lang_id),
            "n": counts[piece_ids],
        }
