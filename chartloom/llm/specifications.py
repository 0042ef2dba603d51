"""Reference DuckDB queries over the `documents` and `embeddings` views that define the expected output of some jobs.

The queries are written for clarity rather than scale, and the tests compare job output against them.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _build_substring_dedup_sql(window: int) -> str:
    return f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS run FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)
    QUALIFY count(*) OVER onward = {window}
),
repeated AS (SELECT doc_id, place, true AS found FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id),
judged AS (
    SELECT *, count(found) OVER (PARTITION BY doc_id ORDER BY place ROWS {window - 1} PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
),
spanned AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
       (count(*) FILTER (opens))::INT AS n_spans
FROM texts LEFT JOIN spanned USING (doc_id) GROUP BY doc_id
"""


SUBSTRING_DEDUP_SQL = _build_substring_dedup_sql(13)

SUFFIX_ARRAY_DEDUP_SQL = _build_substring_dedup_sql(50)

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER onward = 5 OR place = 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

HARD_NEGATIVE_TRIPLETS_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id % 100 = 0 AND anchor.vec_id != other.vec_id
),
positives AS (
    FROM scored WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id, (row_number() OVER best_first)::INT AS rank,
       other.vec_id AS negative_id, positive.score AS positive_score, other.score AS negative_score
FROM positives positive JOIN scored other USING (anchor_id)
WHERE NOT other.alike AND 100 * other.score BETWEEN 80 * positive.score AND 100 * positive.score
WINDOW best_first AS (PARTITION BY anchor_id, positive.vec_id ORDER BY other.score DESC, other.vec_id)
QUALIFY rank <= 5
"""
