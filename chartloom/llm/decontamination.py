"""Detect benchmark items in training documents using BM25 retrieval and question and answer n-gram overlap.

The items are indexed and every document passage is a query, so the corpus is scanned but never shuffled.
Weights are normalised by each item's score against itself, so a single threshold works for all items.
Passages overlap by half and long items are indexed in parts, so any copy has a part that fits within one passage.

Tasks build the index in shards and write them to the shared directory, from which each executor fetches them once.
Each document batch is tokenized once and searched shard by shard, so memory use does not grow with the shard count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chartloom.functions.sql import cols
from chartloom.llm.arrays import (
    to_list_array,
    factorize,
    group_offsets,
    group_indices,
    concat_ranges,
)
from chartloom.llm.block_max import BlockMaxIndex
from chartloom.llm.corpus import (
    Columns,
    select_keyed_docs,
    map_batches,
    checkpoint_rows,
    exclude_docs,
)
from chartloom.llm.words import ASCII_NON_ALPHANUMERIC, Words, find, normalise_texts
from chartloom.operators.joins import lookup_join

_K1, _B = 1.2, 0.75
# About 30 million benchmark items, whose index takes several gigabytes of disk on each executor.
MAX_BENCHMARK_WORDS = 1_000_000_000
# At the default shard size, the cached shards use about 200 MB of memory per task.
_SHARDS_IN_MEMORY = 16
_SHARD_SCHEMA = (
    "vocabulary array<binary>, terms array<int>, entries array<int>, weights array<float>, item_of array<int>,"
    " words array<int>, n_words array<int>, n_question array<int>, item_ids array<bigint>"
)
_LEAK_COLUMNS = {
    "doc_id": "bigint",
    "row_key": "bigint",
    "item_id": "bigint",
    "first_word": "bigint",
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_LEAK_SCHEMA = ", ".join(map(" ".join, _LEAK_COLUMNS.items()))


@dataclass(frozen=True)
class LeakRule:
    """Criteria for a leaked item. Matching is case-insensitive and treats punctuation as a word separator.

    Passages are `2 * stride` words long. A passage retrieves every item for which it scores at least `min_bm25` of
    the item's self-score. An item word is matched if it is in an n-gram of `run_words` words found in or near that
    passage. The item has leaked if the fraction of matched words reaches `min_overlap` in both question and answer,
    or in either one with at least `telling_words` words matched in total. A missing question or answer is ignored.
    """

    stride: int = 64
    min_bm25: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    telling_words: int = 13


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split `text` into question and answer after the last question mark, or else after two thirds of the words."""
    words = r"split(trim(text), '\\s+')"
    split_at = f"int(ceil(2 * size({words}) / 3))"
    return items.selectExpr(
        "item_id",
        rf"IF(contains(text, '?'), regexp_extract(text, '(?s)^.*\\?', 0), array_join(slice({words}, 1, {split_at}), ' '))"
        " AS question",
        f"IF(contains(text, '?'), substring_index(text, '?', -1), array_join(slice({words}, {split_at} + 1, {split_at}), ' '))"
        " AS answer",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = 300_000,
) -> DataFrame:
    """Return one row per document and leaked item. `items` must have item_id, question and answer columns.

    The result has doc_id, row_key, item_id and the best passage's first_word, normalised bm25, question_overlap and
    answer_overlap. The best passage matches the most words, with ties broken by highest BM25, then earliest position.
    The corpus is scanned once. Each index shard holds about `words_per_index` words, which affects neither weights
    nor results. Raises ValueError if the items total more than `MAX_BENCHMARK_WORDS` words.

    Null or empty texts and items never match. Items are deduplicated, but documents are not. Null ids are passed
    through, other columns are ignored, and the result is empty if either input is empty.
    """
    if rule.min_bm25 <= 0 or min(rule.stride, rule.run_words) < 1:
        raise ValueError(
            "the BM25 threshold, the stride and the run length must be positive"
        )
    distinct_items = items.select(
        *cols(
            item_id="bigint(item_id)",
            question="string(question)",
            text="concat_ws(' ', question, answer)",
        )
    ).distinct()
    tokenized = map_batches(
        distinct_items,
        _tokenize_items,
        "item_id bigint, words array<binary>, n_question int",
    )
    tests = checkpoint_rows(
        tokenized.where("size(words) > 0").withColumn(
            "item", F.monotonically_increasing_id()
        ),
        "test-items",
    )
    n_words, n_parts = tests.selectExpr(
        "sum(size(words))", f"sum(ceil(size(words) / {rule.stride}))"
    ).first()
    if not n_words:
        return docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    if n_words > MAX_BENCHMARK_WORDS:
        raise ValueError(
            f"the items have {n_words} words, too many to copy to every executor"
        )
    files = _write_shards(
        tests,
        _build_postings(tests, rule.stride, n_words, n_parts),
        math.ceil(n_words / words_per_index),
    )
    for file in files:
        docs.sparkSession.sparkContext.addFile(file)
    return map_batches(
        select_keyed_docs(docs),
        _ShardSearcher([basename(file) for file in files], rule),
        _LEAK_SCHEMA,
    )


def build_leak_report(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return doc_id, a `contaminated` flag, n_items and the top leak's metrics for each input row.

    Leaks are ranked by question overlap, answer overlap, BM25 and then item_id, all descending.
    """
    top_leak_expr = "max(struct(question_overlap, answer_overlap, bm25, item_id))"
    leaks = (
        find_leaks(docs, items, rule)
        .groupBy(F.struct("doc_id", "row_key").alias("row"))
        .agg(
            *cols(n_items="size(collect_set(struct(item_id)))", plainest=top_leak_expr)
        )
    )
    return lookup_join(
        select_keyed_docs(docs).selectExpr("struct(doc_id, row_key) AS row"),
        leaks,
        ["row"],
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "plainest.*",
    )


def drop_contaminated_docs(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, keeping all columns."""
    return exclude_docs(docs, find_leaks(docs, items, rule))


def _tokenize(texts: pa.Array) -> Words:
    return Words(normalise_texts(texts), ASCII_NON_ALPHANUMERIC)


def _tokenize_items(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = _tokenize(batch["text"])
    tokens = to_list_array(words.vocabulary.take(words.codes), words.counts)
    yield {
        "item_id": batch["item_id"],
        "words": tokens,
        "n_question": _tokenize(batch["question"]).counts,
    }


def _build_postings(
    tests: DataFrame, words_per_part: int, n_words: int, n_parts: int
) -> DataFrame:
    """Compute the BM25 weight of each term in each item part, normalised to sum to 1 per part."""
    part_expr = f"place * ceil(n_words / {words_per_part}) div n_words"
    term_counts = (
        tests.selectExpr(
            "item", "size(words) AS n_words", "posexplode(words) AS (place, term)"
        )
        .groupBy("item", *cols(part=part_expr), "term")
        .agg(*cols(tf="count(*)"))
    )
    term_idf = term_counts.groupBy("term").agg(
        *cols(idf=f"ln(1 + ({n_parts} - count(*) + 0.5D) / (count(*) + 0.5D))")
    )
    saturation = f"tf + {_K1}D * (1 - {_B}D + {_B}D * length / {n_words / n_parts}D)"
    return (
        lookup_join(term_counts, term_idf, ["term"], "inner")
        .selectExpr("*", "sum(tf) OVER (PARTITION BY item, part) AS length")
        .selectExpr(
            "item",
            "part",
            "length",
            "term",
            f"idf * tf * ({_K1}D + 1) / ({saturation}) AS weight",
        )
        .withColumn(
            "weight", F.expr("weight / sum(weight) OVER (PARTITION BY item, part)")
        )
    )


def _write_shards(tests: DataFrame, postings: DataFrame, n_shards: int) -> list[str]:
    """Hash-partition the items into shards, index and write each shard in a task, and return the file paths."""

    def group_by_shard(df: DataFrame) -> GroupedData:
        sharded_df = df.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(item), {n_shards}))")
        )
        return sharded_df.repartition(n_shards, "shard").groupBy("shard")

    shards = (
        group_by_shard(tests)
        .cogroup(group_by_shard(checkpoint_rows(postings, "postings")))
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return sorted(
        checkpoint_rows(shards, "benchmark-index", rows_per_file=1).inputFiles()
    )


def _build_shard(tests: pa.Table, postings: pa.Table) -> pa.Table:
    """Pack a shard's items and postings into one row. Parts are sorted by length to tighten the block-max bounds."""
    postings = postings.sort_by(
        [(name, "ascending") for name in ("length", "item", "part")]
    )
    items = find(postings["item"].combine_chunks(), tests["item"].combine_chunks())
    entries, is_first = factorize(postings["part"].to_numpy() * len(tests) + items)
    vocabulary = postings["term"].unique().sort()
    words = tests["words"].combine_chunks()
    terms = find(postings["term"].combine_chunks(), vocabulary)
    term_order = np.argsort(terms, kind="stable")
    int_arrays = {
        "terms": terms[term_order],
        "entries": entries[term_order],
        "item_of": items[is_first],
        "words": find(words.flatten(), vocabulary),
        "n_words": words.value_lengths().to_numpy(),
        "n_question": tests["n_question"].to_numpy(),
    }
    arrays = {name: values.astype(np.int32) for name, values in int_arrays.items()} | {
        "vocabulary": vocabulary,
        "weights": postings["weight"].to_numpy()[term_order].astype(np.float32),
        "item_ids": tests["item_id"].combine_chunks(),
    }
    return pa.table(
        {name: to_list_array(values, [len(values)]) for name, values in arrays.items()}
    )


class _IndexShard:
    """A shard's items, encoded as term ids, and their block-max index."""

    def __init__(self, row: pa.RecordBatch):
        arrays = {name: row[name].flatten() for name in row.column_names}
        self.vocabulary = arrays.pop("vocabulary")
        self.item_ids = arrays.pop("item_ids").to_pylist()
        arrays = {name: values.to_numpy() for name, values in arrays.items()}
        self.index = BlockMaxIndex(
            arrays["terms"], arrays["entries"], arrays["weights"]
        )
        self.item_of = arrays["item_of"]
        self.n_question = arrays["n_question"]
        self.words = arrays["words"]
        self.bounds = group_offsets(arrays["n_words"])


class _ShardSearcher:
    """Per-task searcher over shards distributed via SparkFiles. Shards beyond the cache limit are reread per batch."""

    def __init__(self, files: Sequence[str], rule: LeakRule):
        self.files = files
        self.rule = rule
        self.n_held = _SHARDS_IN_MEMORY
        self.held: dict[str, list[_IndexShard]] = {}

    def __call__(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        words = _tokenize(batch["text"])
        leaks = [
            leak
            for shard in self._shards()
            for leak in _find_shard_leaks(words, shard, self.rule)
        ]
        if leaks:
            rows, *match_columns = map(list, zip(*leaks))
            yield dict(
                zip(
                    _LEAK_COLUMNS,
                    [
                        batch["doc_id"].take(rows),
                        batch["row_key"].take(rows),
                        *match_columns,
                    ],
                )
            )

    def _shards(self) -> Iterator[_IndexShard]:
        for name in self.files:
            shards = self.held.get(name)
            if shards is None:
                with pq.ParquetFile(SparkFiles.get(name)) as file:
                    shards = [
                        _IndexShard(row)
                        for row in file.iter_batches(1, use_threads=False)
                    ]
                if len(self.held) < self.n_held:
                    self.held[name] = shards
            yield from shards


def _find_shard_leaks(words: Words, shard: _IndexShard, rule: LeakRule) -> list[tuple]:
    """Return the row index, item id and best passage's metrics for each text and leaked item in the shard."""
    terms = find(words.vocabulary, shard.vocabulary)[words.codes]
    n_passages = np.maximum(-(-words.counts // rule.stride) - 1, 1)
    rows = group_indices(n_passages)
    first_words = concat_ranges(0, n_passages) * rule.stride
    starts = words.bounds[rows] + first_words
    sizes = np.minimum(2 * rule.stride, words.bounds[rows + 1] - starts)

    query_terms = terms[concat_ranges(starts, sizes)]
    keys = np.sort(
        (group_indices(sizes) * len(shard.vocabulary) + query_terms)[query_terms >= 0]
    )
    passages, distinct_terms = np.divmod(
        keys[np.diff(keys, prepend=-1) > 0], len(shard.vocabulary)
    )

    best_leaks = {}
    for hits in shard.index.search(
        distinct_terms, np.bincount(passages), rule.min_bm25
    ):
        for passage, entry, score in zip(*(column.tolist() for column in hits)):
            row, item = rows[passage], shard.item_of[entry]
            item_terms = shard.words[
                shard.bounds[item] : shard.bounds[item + 1]
            ].tolist()
            left = max(starts[passage] - len(item_terms), words.bounds[row])
            right = min(
                starts[passage] + sizes[passage] + len(item_terms),
                words.bounds[row + 1],
            )
            if metrics := _verify_leak(
                item_terms, shard.n_question[item], terms[left:right].tolist(), rule
            ):
                n_matched, *overlaps = metrics
                leak = (
                    (n_matched, score, -passage),
                    first_words[passage],
                    score,
                    *overlaps,
                )
                best_leaks[row, item] = max(
                    leak,
                    best_leaks.get((row, item), leak),
                    key=lambda candidate: candidate[0],
                )
    return [
        (row, shard.item_ids[item], *leak[1:])
        for (row, item), leak in best_leaks.items()
    ]


def _verify_leak(
    item_terms: list[int], n_question: int, context: list[int], rule: LeakRule
) -> tuple | None:
    """Return the matched word count, question overlap and answer overlap, or None if the item has not leaked."""

    def iter_ngrams(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(length)))

    n_matched, overlaps = 0, []
    for field in (item_terms[:n_question], item_terms[n_question:]):
        length = min(rule.run_words, len(field))
        context_ngrams = set(iter_ngrams(context, length))
        match_starts = [
            start
            for start, ngram in enumerate(iter_ngrams(field, length))
            if ngram in context_ngrams
        ]
        n_field_matched = len(
            {start + shift for start in match_starts for shift in range(length)}
        )
        n_matched += n_field_matched
        overlaps.append(n_field_matched / len(field) if field else None)
    meets_threshold = [
        overlap >= rule.min_overlap for overlap in overlaps if overlap is not None
    ]
    leaked = (
        all(meets_threshold) or any(meets_threshold) and n_matched >= rule.telling_words
    )
    return (n_matched, *overlaps) if leaked else None
