"""Brute-force reference implementations of the corpus operators, and small synthetic test corpora."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from tests.support.tables import create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "text_key",
    "locator",
    "_metadata",
    "score",
    "kept",
    "length",
    "root",
    "place",
    "label",
    "a.b",
)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (ID, text) rows, with extra columns to expose name collisions in the operators."""
    ddl = ", ".join(
        [DOCS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_dataframe(
        spark, ddl, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(partitions)


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(1, 3)
    return " ".join(words)


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    common_text = random_text("common", 70)
    long_text = random_text("long", 400_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, common_text),
        (4, common_text),
        (4, random_text("other", 60)),
        (None, common_text),
        (None, None),
        (-5, f"Größe naïve 日本語 \x00 {random_text('other', 60)}"),
        (2**62, f"\n{common_text.upper()}\r\n\r\n{common_text} "),
        (7, long_text),
        (8, f"{long_text} {common_text}"),
    ]


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def remove_duplicate_spans(rows, window):
    """Yield each row's ID, word count and words left after removing windows that also occur under a smaller ID."""

    def hash_windows(words):
        return map(hash, zip(*(words[offset:] for offset in range(window))))

    min_id_by_hash = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_hash.update(dict.fromkeys(hash_windows(split(text)), doc_id))
    for doc_id, text in rows:
        words = split(text)
        keep_mask = [True] * len(words)
        for start, window_hash in enumerate(hash_windows(words)):
            if doc_id is not None and min_id_by_hash[window_hash] < doc_id:
                keep_mask[start : start + window] = [False] * window
        yield doc_id, len(words), [word for word, keep in zip(words, keep_mask) if keep]


def shingle_set(text, shingle_words=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    return {b" ".join(words[start : start + shingle_words]) for start in starts}


def similar_pairs(sets, threshold=0.75):
    """Yield the indices and Jaccard similarity of each pair of overlapping sets that meets the threshold."""
    min_similarity = Fraction(str(threshold))
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if (
            overlap
            and (
                similarity := Fraction(
                    overlap, len(sets[left]) + len(sets[right]) - overlap
                )
            )
            >= min_similarity
        ):
            yield left, right, float(similarity)


def find_near_duplicate_groups(rows, shingle_words=5, threshold=0.75):
    """Compare all pairs and return each row's ID, shingle count and the smallest ID in its connected component."""
    shingle_sets, groups = [shingle_set(text, shingle_words) for _, text in rows], list(
        range(len(rows))
    )
    for left, right, _ in similar_pairs(shingle_sets, threshold):
        old_group, new_group = groups[left], groups[right]
        groups = (
            [new_group if group == old_group else group for group in groups]
            if old_group != new_group
            else groups
        )
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] += [doc_id] * (doc_id is not None)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(ids_by_group[group], default=None),
        }
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]
