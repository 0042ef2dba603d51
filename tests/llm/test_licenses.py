"""Test license detection, checking the filtered join against a brute-force comparison of blocks and templates."""

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from chartloom.llm import licenses
from chartloom.llm.license_notices import TEMPLATES, LicenseTemplate, read_templates
from tests.llm import plain
from tests.llm.plain import make_documents_df, apply_random_edits, random_text
from tests.support.tables import assert_same_rows


def tokens(text):
    return list(
        pairwise(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    templates = [
        LicenseTemplate("made up", str(size), random_text(size, size, vocabulary=9))
        for size in (2, 4, 9, 17, 18, 40, 70)
    ]
    rows = [
        (
            seed,
            f"{random_text(seed, seed, 12)} {apply_random_edits(templates[seed % 7].text, seed, seed % 3)} {random_text(-seed, 9, 9)}",
        )
        for seed in range(120)
    ]
    expected = []
    for doc_id, text in rows:
        for template_id, template in enumerate(templates):
            template_bigrams = set(tokens(template.text))
            stride = licenses.block_stride(len(tokens(template.text)))
            for start in range(0, len(tokens(text)), stride):
                containment = Fraction(
                    len(
                        template_bigrams.intersection(
                            tokens(text)[start : start + 2 * stride]
                        )
                    ),
                    len(template_bigrams),
                )
                if containment >= Fraction(str(threshold)):
                    expected.append(
                        dict(
                            doc_id=doc_id,
                            first_word=start,
                            template=template_id,
                            containment=float(containment),
                        )
                    )
    matches_df = licenses.find_matching_blocks(
        make_documents_df(spark, rows), templates, threshold
    )
    assert_same_rows(matches_df.select(*expected[0]), expected)


def test_each_notice_matches_only_its_own_label(spark):
    rows = [
        (n, f"{random_text(n, n)}\n{notice.text}. {random_text(0, 9)}")
        for n, notice in enumerate(TEMPLATES)
    ]
    result = (
        licenses.scan(make_documents_df(spark, rows), phrases={})
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score) for row in result] == [
        ([notice.label], 1) for notice in TEMPLATES
    ]


def test_detects_phrases_and_reworded_notices(spark):
    reworded = (
        "# Redistribution and use in source or binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met"
    )
    cases = {
        "MIT-License; the apache\nLICENSE, mit license": (
            7,
            3,
            0,
            5,
            ["apache", "mit"],
            ["apache", "mit"],
        ),
        "submit license, mit licensed, mit\u00a0license, general license": (
            7,
            0,
            None,
            None,
            [],
            [],
        ),
        "GNU Lesser General Public License": (5, 1, 2, 2, ["gpl"], ["gpl", "lgpl"]),
        reworded: (21, 0, None, None, [], ["bsd"]),
        "mit": (1, 0, None, None, [], []),
        "license": (1, 0, None, None, [], []),
    }
    result = (
        licenses.scan(make_documents_df(spark, list(enumerate(cases)), partitions=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:-1] for row in result] == list(cases.values())
    assert [row.score for row in result] == [0, 0, 1, 0.9, 0, 0]


def test_license_names_and_restrictions_determine_labels(spark):
    (full_mit_text,) = (
        notice.text for notice in TEMPLATES if "NONINFRINGEMENT" in notice.text
    )
    cases = {
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["cc-by-nc-nd"],
        "CC BY-NC-SA 2.0": ["cc-by-nc-sa"],
        "This Source Code Form is subject to the terms of the Acme Public License": [],
        f"CC BY 4.0 {random_text(1, 100)} CC BY-NC-SA 2.1": ["cc-by", "cc-by-nc-sa"],
        "Anyone may deal in it, " + full_mit_text.partition("restriction,")[2]: ["mit"],
    }
    result = (
        licenses.scan(make_documents_df(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in result] == list(cases.values())


def test_full_text_templates_from_directory_distinguish_versions(spark, tmp_path):
    # These licenses are synthetic test data.
    texts = {
        "Acme-1.0": random_text("terms", 3000),
        "Acme-2.0": apply_random_edits(random_text("terms", 3000), 1, 100),
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_documents_df(
        spark,
        [(1, f"{random_text(1, 5000)} {apply_random_edits(texts['Acme-2.0'], 2, 30)}")],
    )
    assert licenses.scan(docs, read_templates(str(tmp_path))).first().labels == [
        "acme-2.0"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    notice_rows = [
        (None, "All rights reserved."),
        (4, "CC BY 4.0"),
        (4, "CC BY 4.0"),
        (9, f"{random_text(1, 300_000)} CC0 1.0"),
    ]
    result = licenses.scan(
        make_documents_df(spark, plain.edge_case_rows() + notice_rows)
    ).collect()
    assert len(result) == len(plain.edge_case_rows()) + 4
    label_counts = Counter((row.doc_id, *row.labels) for row in result if row.labels)
    assert label_counts == {
        (None, "all-rights-reserved"): 1,
        (4, "cc-by"): 2,
        (9, "cc0"): 1,
    }
    assert [tuple(row) for row in result if row.doc_id == 1] == [
        (1, 0, 0, None, None, [], [], 0)
    ]
    assert licenses.scan(make_documents_df(spark, [])).collect() == []
