"""License detection with an exact set-similarity join between text blocks and notice templates.

Tokens are word bigrams. A block matches a template if it contains enough of the template's tokens. Tokens are
ordered by ascending corpus frequency, and a candidate pair is verified only if it passes the length, prefix
and positional filters, none of which produce false negatives (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.sql import cols
from chartloom.llm.arrays import to_list_array
from chartloom.llm.corpus import Columns, select_keyed_docs, map_batches
from chartloom.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate
from chartloom.llm.words import ASCII_NON_ALPHANUMERIC, Words, find
from chartloom.operators.joins import lookup_join

# Templates are shipped to every task. This limit fits the full texts of several hundred licenses.
MAX_TEMPLATE_WORDS = 1_000_000
_MIN_STRIDE = 16


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each row with the licenses detected by phrase or template matching.

    Returns doc_id, n_words, the count and positions of `phrases` matches (n_base, first_word, last_word), their
    `base_labels`, all `labels`, and `score`. The score is the highest containment among templates that reach the
    threshold and whose name matches in full, or 0 if there are none. Where blocks matching the same template family
    overlap, only those with the highest containment contribute a label, including ties. Words are runs of ASCII
    letters, digits and characters from other scripts, with A-Z lower-cased.

    Null or empty text has no words, no labels and a score of 0. Every input row produces an output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    phrase_matches = map_batches(
        select_keyed_docs(docs),
        partial(_find_phrase_positions, phrases=dict(phrases)),
        "doc_id bigint, row_key bigint, n_words bigint, places array<bigint>, base_labels array<string>",
    ).withColumn("row", F.struct("doc_id", "row_key"))
    cells_sql = (
        f"explode(sequence(first_word, first_word + 2 * stride - 1, {_MIN_STRIDE}))"
    )
    max_containment_sql = "max(containment) OVER (PARTITION BY row, family, cell)"
    template_matches = (
        find_matching_blocks(docs, templates, threshold)
        .where("has_name")
        .select("*", *cols(row="struct(doc_id, row_key)", cell=cells_sql))
        .repartition("row")
        .select("*", *cols(is_best=f"containment = {max_containment_sql}"))
        .groupBy("row", "first_word", "template", "label", "containment")
        .agg(*cols(is_best="bool_and(is_best)"))
        .groupBy("row")
        .agg(
            *cols(
                own_labels="collect_set(label) FILTER (WHERE is_best)",
                score="max(containment)",
            )
        )
    )
    return lookup_join(phrase_matches, template_matches, ["row"]).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
        "base_labels",
        "array_sort(array_union(base_labels, coalesce(own_labels, array()))) AS labels",
        "coalesce(score, 0D) AS score",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find all text blocks that contain at least a `threshold` fraction of a template's tokens.

    Returns doc_id, row_key, the block's first_word and stride, the template's index, family and label, the
    `containment`, and `has_name` (whether the block contains the template's full name). Blocks are sliding windows
    that start every `block_stride` tokens and span two strides, so any notice fits within one block.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_keyed_docs(docs)
    vocab = _BigramVocabulary(templates)
    counts = (
        map_batches(texts.select("text"), vocab.counts, "token int, n bigint")
        .groupBy("token")
        .sum("n")
        .toArrow()
    )
    frequencies = np.bincount(
        *(column.to_numpy() for column in counts.columns), len(vocab.pairs)
    )
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))

    template_sets = []
    prefixes = []
    min_overlap_by_stride = {}
    for template_id, (template, template_tokens) in enumerate(
        zip(templates, vocab.of_templates)
    ):
        token_ranks = sorted(set(ranks[template_tokens].tolist()))
        stride = block_stride(len(template_tokens))
        min_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10_000) * len(token_ranks)
        )
        min_overlap_by_stride[stride] = min(
            min_overlap, min_overlap_by_stride.get(stride, min_overlap)
        )
        name_ranks = ranks[vocab.occurrences(_split_words([template.name]))[1]].tolist()
        template_sets.append(
            (
                template_id,
                template.family,
                template.label,
                stride,
                token_ranks,
                name_ranks,
            )
        )
        for position, token in enumerate(
            token_ranks[: len(token_ranks) - min_overlap + 1]
        ):
            prefixes.append(
                (
                    stride,
                    token,
                    template_id,
                    min_overlap,
                    len(token_ranks) - position - 1,
                )
            )
    template_schema = "template int, family string, label string, stride int, wanted array<int>, name array<int>"
    template_sets = spark.createDataFrame(template_sets, template_schema)
    prefixes = spark.createDataFrame(
        prefixes, "stride int, token int, template int, needed int, template_rest int"
    )

    blocks = map_batches(
        texts,
        partial(vocab.blocks, ranks=ranks, least_needed=min_overlap_by_stride),
        "doc_id bigint, row_key bigint, first_word bigint, stride int, n_prefix int, tokens array<int>",
    )
    candidates = (
        blocks.selectExpr(
            "*", "posexplode(slice(tokens, 1, n_prefix)) AS (place, token)"
        )
        .join(F.broadcast(prefixes), ["stride", "token"])
        # Length and prefix filters: the block must have enough tokens left to reach the minimum overlap.
        .where("size(tokens) - place >= needed")
        .groupBy("doc_id", "row_key", "first_word", "tokens", "template", "needed")
        # Positional filter: the overlap is at most the matches so far plus the tokens that can follow the last one.
        .agg(
            *cols(
                at_most="count(*) + min(least(size(tokens) - place - 1, template_rest))"
            )
        )
        .where("at_most >= needed")
    )
    return (
        candidates.join(F.broadcast(template_sets), "template")
        .withColumn("shared", F.size(F.array_intersect("tokens", "wanted")))
        .where("shared >= needed")
        .select(
            *(
                "doc_id",
                "row_key",
                "first_word",
                "stride",
                "template",
                "family",
                "label",
            ),
            *cols(
                containment="shared / size(wanted)",
                has_name="size(array_except(name, tokens)) = 0",
            ),
        )
    )


def block_stride(n_tokens: int) -> int:
    """Round a template's token count up to a power of two, with a minimum of 16."""
    return max(_MIN_STRIDE, 1 << (n_tokens - 1).bit_length())


def _split_words(texts: pa.Array | Sequence[str]) -> Words:
    return Words(
        pa.array(texts, pa.large_string()), ASCII_NON_ALPHANUMERIC, lower_ascii=True
    )


class _BigramVocabulary:
    """The word bigrams in the templates. Other bigrams cannot affect containment, so they are dropped from texts."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        words = _split_words([template.text for template in templates])
        if len(words) > MAX_TEMPLATE_WORDS or (words.counts < 2).any():
            raise ValueError(
                f"each template needs two words, and all together at most {MAX_TEMPLATE_WORDS}"
            )
        self.vocabulary = words.vocabulary
        starts = words.run_starts(2)
        bigrams = pa.array(
            words.codes[starts] * len(self.vocabulary) + words.codes[starts + 1]
        ).dictionary_encode()
        self.pairs = bigrams.dictionary
        self.of_templates = np.split(
            bigrams.indices.to_numpy(), np.cumsum(words.counts - 1)[:-1]
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        word_ids = find(words.vocabulary, self.vocabulary)[words.codes]
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (words.rows[:-1] == words.rows[1:])
        )
        tokens = find(
            word_ids[starts] * len(self.vocabulary) + word_ids[starts + 1], self.pairs
        )
        return starts[tokens >= 0], tokens[tokens >= 0]

    def counts(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens, counts = np.unique(
            self.occurrences(_split_words(batch["text"]))[1], return_counts=True
        )
        yield {"token": tokens, "n": counts}

    def blocks(
        self, batch: pa.RecordBatch, ranks: np.ndarray, least_needed: Mapping[int, int]
    ) -> Iterator[Columns]:
        """Yield the sorted token ranks of each block with enough tokens to match a template of the same stride."""
        words = _split_words(batch["text"])
        starts, tokens = self.occurrences(words)
        positions = words.places[starts]
        for stride, min_overlap in least_needed.items():
            current_block_keys = (starts - positions % stride) * len(ranks) + ranks[
                tokens
            ]
            previous_block_keys = current_block_keys[
                positions >= stride
            ] - stride * len(ranks)
            block_starts, token_ranks = np.divmod(
                np.union1d(current_block_keys, previous_block_keys), len(ranks)
            )
            block_starts, sizes = np.unique(block_starts, return_counts=True)
            is_candidate = sizes >= min_overlap
            rows = words.rows[block_starts[is_candidate]]
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "row_key": batch["row_key"].take(rows),
                "first_word": words.places[block_starts[is_candidate]],
                "stride": np.full(len(rows), stride),
                "n_prefix": sizes[is_candidate] - min_overlap + 1,
                "tokens": to_list_array(
                    token_ranks[np.repeat(is_candidate, sizes)].astype(np.int32),
                    sizes[is_candidate],
                ),
            }


def _find_phrase_positions(
    batch: pa.RecordBatch, phrases: Mapping[str, str]
) -> Iterator[Columns]:
    words = _split_words(batch["text"])
    phrase_words = _split_words(list(phrases))
    word_ids = find(words.vocabulary, phrase_words.vocabulary)[words.codes]
    is_match = np.zeros(len(words), bool)
    labels = [set() for _ in range(len(batch))]
    for label, phrase in zip(
        phrases.values(), np.split(phrase_words.codes, phrase_words.bounds[1:-1])
    ):
        starts = words.run_starts(len(phrase))
        for offset, code in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == code]
        is_match[starts] = True
        for row in set(words.rows[starts].tolist()):
            labels[row].add(label)
    yield {
        "doc_id": batch["doc_id"],
        "row_key": batch["row_key"],
        "n_words": words.counts,
        "places": to_list_array(
            words.places[is_match],
            np.bincount(words.rows[is_match], minlength=len(batch)),
        ),
        "base_labels": [sorted(row_labels) for row_labels in labels],
    }
