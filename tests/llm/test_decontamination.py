"""Tests that WAND retrieval matches exhaustive scoring and that only verified items count as leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from chartloom.llm import decontamination
from chartloom.llm.block_max import BlockMaxIndex
from tests.llm import plain
from tests.llm.plain import make_documents_df, apply_random_edits, random_text
from tests.support.tables import assert_same_rows, create_dataframe, collect_rows
from tests.support.task_log import logged_tasks

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
# The questions and answers are synthetic test data.
BENCHMARK_ITEMS = [
    (i, random_text(f"question {i}", 24), random_text(f"answer {i}", 1 + i % 9))
    for i in range(40)
]


@pytest.mark.parametrize("threshold", [0.05, 1.0, 2.5])
def test_wand_finds_exactly_the_entries_above_the_threshold(threshold):
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 201) ** 0.8
    weights = (
        (rng.random((333, 200)) < term_probs) * rng.uniform(0.01, 1, (333, 200))
    ).astype(np.float32)
    queries = rng.random((4000, 200)) < term_probs * rng.integers(4, size=(4000, 1))
    entries, terms = np.nonzero(weights)
    hits = BlockMaxIndex(terms, entries, weights[entries, terms]).search(
        np.nonzero(queries)[1], queries.sum(axis=1), threshold
    )
    actual = np.zeros((4000, 333))
    expected = queries @ weights.astype(float).T
    for query, entry, score in hits:
        actual[query, entry] += score
    assert actual.any() and np.allclose(actual, expected * (expected >= threshold))


def test_finds_exact_matches_at_any_offset(spark):
    long_item = (99, random_text("long question", 300), "yes")
    rows = [
        (
            n,
            f"{random_text(n, n)} {' '.join(BENCHMARK_ITEMS[n % 40][1:])} {random_text(-n, n % 7)}",
        )
        for n in range(200)
    ]
    rows += [
        (200, f"{random_text(1, 300_000)} {' '.join(long_item[1:])}"),
        (201, random_text(2, 5000)),
    ]
    docs = make_documents_df(spark, rows)
    items = create_dataframe(spark, ITEMS_SCHEMA, [*BENCHMARK_ITEMS, long_item])
    leaks = collect_rows(decontamination.find_leaks(docs, items))
    expected = [*((doc_id, doc_id % 40) for doc_id in range(200)), (200, 99)]
    assert sorted((leak["doc_id"], leak["item_id"]) for leak in leaks) == expected
    assert all(
        leak["question_overlap"]
        == leak["answer_overlap"]
        == round(leak["bm25"], 5)
        == 1
        for leak in leaks
    )
    assert_same_rows(
        decontamination.find_leaks(docs, items, words_per_index=500), leaks
    )


def brute_force_leaks(rows, items):
    """Find leaks of short items under the default rule by computing BM25 for every passage and item."""
    term_counts = [
        Counter(f"{question} {answer}".split()) for _, question, answer in items
    ]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)
    doc_freq = Counter(term for counts in term_counts for term in counts)

    def count_matched_words(field, context):
        n = min(4, len(field))
        context_text = f" {' '.join(context)} "
        starts = [
            pos
            for pos in range(len(field) - n + 1)
            if f" {' '.join(field[pos : pos + n])} " in context_text
        ]
        return len({pos + offset for pos in starts for offset in range(n)})

    leaks = {}
    for (item_id, *fields), counts in zip(items, term_counts):
        fields, size = [field.split() for field in fields], counts.total()
        idf = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in counts
        }
        weights = {
            term: idf[term] * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_length))
            for term, tf in counts.items()
        }
        for doc_id, text in rows:
            words, matches = text.split(), []
            for start in range(0, max(len(words) - 64, 1), 64):
                passage = set(words[start : start + 128])
                bm25 = sum(
                    weight for term, weight in weights.items() if term in passage
                ) / sum(weights.values())
                if bm25 >= 0.5:
                    n_matched = [
                        count_matched_words(
                            field, words[max(start - size, 0) : start + 128 + size]
                        )
                        for field in fields
                    ]
                    overlaps = [
                        count / len(field) for count, field in zip(n_matched, fields)
                    ]
                    if (
                        min(overlaps) >= 0.6
                        or max(overlaps) >= 0.6
                        and sum(n_matched) >= 13
                    ):
                        matches.append(
                            ((sum(n_matched), bm25, -start), (start, bm25, *overlaps))
                        )
            if matches:
                leaks[doc_id, item_id] = pytest.approx(max(matches)[1])
    return leaks


def test_edited_leaks_match_brute_force_with_one_scan_and_no_shuffle(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SHARDS_IN_MEMORY", 2)
    edited_texts = [
        apply_random_edits(" ".join(BENCHMARK_ITEMS[n % 40][1:]), n, n % 25)
        for n in range(300)
    ]
    rows = [
        (n, f"{random_text(n, n)} {text} {random_text(-n, n % 90)}")
        for n, text in enumerate(edited_texts)
    ]
    make_documents_df(spark, rows).write.parquet(out)
    leaks = decontamination.find_leaks(
        spark.read.parquet(out),
        create_dataframe(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS),
        words_per_index=150,
    )
    with logged_tasks(spark, tmp_path / "log") as log:
        actual = {(leak.doc_id, leak.item_id): leak[3:] for leak in leaks.collect()}
    assert 50 < len(actual) < 250 and actual == brute_force_leaks(rows, BENCHMARK_ITEMS)
    assert log.scanned == len(rows) and log.shuffled_bytes == 0


def test_prunes_ranges_matching_only_common_terms():
    entries = np.repeat(np.arange(1600), 3)
    terms = np.column_stack(
        [np.zeros(1600, int), np.ones(1600, int), 2 + np.arange(1600)]
    ).ravel()
    index = BlockMaxIndex(terms, entries, np.tile([0.05, 0.05, 0.45], 1600))
    queries = np.array([0, 1, 0, 1, 2 + 777]), np.array([2, 3])
    assert np.array(list(index.promising_ranges(*queries, 0.5))).tolist() == [
        [[1], [777 // 16]]
    ]
    assert [
        entry for _, entries, _ in index.search(*queries, 0.5) for entry in entries
    ] == [777]


def test_rejects_benchmark_too_large_for_executors(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_WORDS", 100)
    with pytest.raises(ValueError, match="too many"):
        decontamination.find_leaks(
            make_documents_df(spark, []),
            create_dataframe(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS),
        )


def test_question_and_answer_are_verified(spark):
    _, question, answer = BENCHMARK_ITEMS[5]
    rows = [
        (1, f"“{question.upper().replace(' ', ', ')}?”\n— {answer}."),
        (2, f"{question} and no answer"),
        (3, f"{apply_random_edits(question, 1, 1)} {answer}"),
        (4, " ".join(sorted(f"{question} {answer}".split()))),
        (5, f"only {answer}"),
        (6, " ".join(question.split()[:8])),
    ]
    report = (
        decontamination.build_leak_report(
            make_documents_df(spark, rows),
            create_dataframe(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.contaminated, row.answer_overlap) for row in report] == [
        (True, 1),
        (True, 0),
        (True, 1),
    ] + [(False, None)] * 3

    term_counts = [
        Counter(f"{question} {answer}".split())
        for _, question, answer in BENCHMARK_ITEMS
    ]
    relative_length = term_counts[5].total() / (
        sum(counts.total() for counts in term_counts) / len(term_counts)
    )

    def bm25(term):
        doc_freq = sum(term in counts for counts in term_counts)
        tf = term_counts[5][term]
        return (
            math.log(1 + (40 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            / (tf + 1.2 * (0.25 + 0.75 * relative_length))
        )

    assert report[1].bm25 == pytest.approx(
        sum(map(bm25, set(question.split()))) / sum(map(bm25, term_counts[5]))
    )


def test_handles_edge_case_rows_and_items(spark):
    leaked_item = (None, random_text("common", 70), None)
    items = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [
            leaked_item,
            leaked_item,
            (1, None, None),
            (2, "", "?!"),
            (3, None, random_text("other", 60)),
        ],
    )
    docs = make_documents_df(spark, plain.edge_case_rows())
    report = Counter(
        (row.doc_id, row.n_items)
        for row in decontamination.build_leak_report(docs, items).collect()
    )
    clean_ids = [1, 2, 3, None, 7]
    assert report == Counter(
        [(doc_id, 0) for doc_id in clean_ids]
        + [(n, 1) for n in (4, 4, 4, None, -5, 2**62, 8)]
    )
    clean_docs = decontamination.drop_contaminated_docs(docs, items)
    assert clean_docs.columns == docs.columns and Counter(
        row.doc_id for row in clean_docs.collect()
    ) == Counter(clean_ids)


def test_breaks_ties_by_earliest_passage_and_largest_item_id(spark):
    _, question, answer = BENCHMARK_ITEMS[5]
    items = create_dataframe(
        spark, ITEMS_SCHEMA, [*BENCHMARK_ITEMS, (99, question, answer)]
    )
    docs = make_documents_df(
        spark, [(1, f"{question} {answer} {'filler ' * 1000} {question} {answer}")]
    )
    leaks = decontamination.find_leaks(docs, items).select("item_id", "first_word")
    assert sorted(leaks.collect()) == [(5, 0), (99, 0)]
    assert decontamination.build_leak_report(docs, items).first().item_id == 99


def test_empty_tables(spark):
    assert (
        decontamination.build_leak_report(
            make_documents_df(spark, []),
            create_dataframe(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS),
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated_docs(
            make_documents_df(spark, [(1, None)]),
            create_dataframe(spark, ITEMS_SCHEMA, BENCHMARK_ITEMS),
        ).count()
        == 1
    )
    assert (
        decontamination.drop_contaminated_docs(
            make_documents_df(spark, [(1, "text")]),
            create_dataframe(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )


def test_splits_plain_text_items_into_question_and_answer(spark):
    items = create_dataframe(
        spark,
        "item_id bigint, text string",
        [(1, "Who?\nAnd why? Nobody"), (2, "a b\nc d e f"), (3, None)],
    )
    expected = [
        (1, "Who?\nAnd why?", " Nobody"),
        (2, "a b c d", "e f"),
        (3, None, None),
    ]
    assert (
        decontamination.split_questions_and_answers(items).orderBy("item_id").collect()
        == expected
    )
