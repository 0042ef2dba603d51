import json
import random
from datetime import date, datetime
from decimal import Decimal
from statistics import NormalDist

import pytest

from chartloom.functions.documents import (
    Fhir,
    Json,
    exceeds_variant_limits,
    is_blank,
    to_json_text,
    may_contain_strings,
    parse_strict,
)
from chartloom.functions.numbers import normal_cdf, one_decimal, triangular, uniform
from chartloom.functions.sql import evaluate_once, literal
from chartloom.functions.times import age_months, format_iso_instant, parse_instant
from tests.support import plain_json
from tests.support.tables import create_dataframe, collect_rows, parse_utc


def evaluate_expression(spark, expression: str, sql_type: str, inputs) -> list:
    """Evaluate a SQL expression over column `x` and return one result per input."""
    return [
        row["y"]
        for row in collect_rows(
            create_dataframe(
                spark, f"x {sql_type}", [[value] for value in inputs]
            ).selectExpr(f"{expression} AS y")
        )
    ]


def test_parse_strict_accepts_only_a_single_valid_json_value(spark):
    # The malformed documents are synthetic test data.
    valid = [
        b"{}",
        b" [1, 2]\r",
        b"null",
        b"0",
        b'"\xc3\xa9"',
        b'{"a":1,"a":2}',
        b"-1.5e3",
    ]
    invalid = [
        None,
        b"",
        b" ",
        b"{} x",
        b"{}]",
        b"1,2",
        b"1]",
        b"{}{}",
        b"[1,]",
        b"{'a':1}",
        b"NaN",
        b"01",
        b'"\xff"',
        b'"\t"',
    ]
    assert evaluate_expression(
        spark, f"{parse_strict('x')} IS NOT NULL", "binary", valid + invalid
    ) == [True] * len(valid) + [False] * len(invalid)


def test_parse_strict_matches_python_on_fuzzed_json(spark):
    # The document and its mutations are synthetic test data.
    rng = random.Random(1)
    valid_json = '{"a":[1,-0.5e+3,true,null,{}],"b\\n":"x\\u00e9é"}'.encode()
    fragments = [
        b"",
        b"//",
        b"/*",
        b"\xef\xbb\xbf",
        b"\xed\xa0\x80",
        *(bytes([byte]) for byte in b"{}[]\",:\\ \t\r\x0c\x00\x7f\x800e.-+u#'"),
    ]
    documents = []
    for _ in range(5000):
        document = bytearray(valid_json)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(document))
            document[offset : offset + rng.randint(0, 1)] = rng.choice(fragments)
        documents.append(bytes(document))
    rejected_flags = evaluate_expression(
        spark, f"{parse_strict('x')} IS NULL", "binary", documents
    )
    assert [
        doc
        for doc, rejected in zip(documents, rejected_flags)
        if rejected != (plain_json.parse(doc) is plain_json.NOT_JSON)
    ] == []


def test_very_long_json_keys_round_trip(spark):
    long_key = 'k\\"é' * 20_000
    valid_json = f'{{"id": "x", "{long_key}1" : {{"{long_key}": ["{long_key}", ":"]}}, "{long_key}2": 2}}'
    # The malformed documents are synthetic test data.
    malformed = [
        valid_json[:-1],
        f'["{long_key}": 1]',
        f'{{"a": "{long_key}": 1}}',
        f'{{"{long_key}\t": 1}}',
        f'{{"{long_key}:',
    ]
    serialized, *rejected = evaluate_expression(
        spark, to_json_text(parse_strict("x")), "string", [valid_json, *malformed]
    )
    assert json.loads(serialized) == json.loads(valid_json) and rejected == [
        None
    ] * len(malformed)
    deeply_nested = "[" * 2000 + valid_json + "]" * 2000
    assert evaluate_expression(
        spark,
        exceeds_variant_limits("x"),
        "string",
        [deeply_nested, valid_json, malformed[0]],
    ) == [True, False, False]


def test_is_blank_matches_null_empty_and_ascii_whitespace(spark):
    assert evaluate_expression(
        spark, is_blank("x"), "string", [None, "", " \t\r\x0b", " ", "0"]
    ) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_json_accessors_return_null_on_type_mismatch(spark):
    documents = [
        '{"a":"7"}',
        '{"a":7}',
        '{"a":7.5}',
        '{"a":7e0}',
        '{"a":true}',
        '{"a":{}}',
        '{"a":null}',
        "{}",
        "[]",
    ]
    value = Json("parse_json(x)")
    assert (
        evaluate_expression(spark, value.text("a"), "string", documents)
        == ["7"] + [None] * 8
    )
    assert (
        evaluate_expression(spark, value.number("a"), "string", documents)
        == [None, 7, 7.5, 7] + [None] * 5
    )
    assert (
        evaluate_expression(spark, value.whole_number("a"), "string", documents)
        == [None, 7, None, 7] + [None] * 5
    )
    assert (
        evaluate_expression(spark, value.has("a"), "string", documents)
        == [True] * 7 + [False] * 2
    )


def test_bare_id_handles_all_reference_formats(spark):
    references = [
        f'{{"reference":"{reference}"}}'
        for reference in (
            "urn:uuid:7",
            "Patient/7",
            "Patient?identifier=http://a/b|7",
            "7",
        )
    ]
    assert (
        evaluate_expression(
            spark, Fhir("parse_json(x)").bare_id(), "string", references
        )
        == ["7"] * 4
    )


def test_text_prefilter_keeps_unicode_escaped_strings(spark):
    lines = ['{"t":"Patient"}', '{"t":"\\u0050atient"}', '{"t":"Patient/1"}']
    assert evaluate_expression(
        spark, may_contain_strings("x", ["Patient"]), "string", lines
    ) == [True, True, False]


def test_evaluate_once_avoids_reparsing_in_filters(spark):
    parsed_df = evaluate_once(
        spark.range(3).selectExpr("string(id) AS x"), document=parse_strict("x")
    )
    plan = (
        parsed_df.where(f"{Json('document').number()} > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json") == parse_strict("x").count("from_json")


def test_parse_instant_rejects_incomplete_or_invalid_timestamps(spark):
    invalid = [
        "2025-01-31",
        "2025-01-31T09:05:00",
        "2025-02-30T00:00:00Z",
        "2025-01-31T24:00:00Z",
        "2025-01-31T09:05:00Z\n",
    ]
    parsed = evaluate_expression(
        spark,
        format_iso_instant(parse_instant("x")),
        "string",
        ["2025-01-31T23:30:00.1234567-01:00", *invalid],
    )
    assert parsed == ["2025-02-01T00:30:00.123456Z"] + [None] * len(invalid)


def test_age_months_counts_completed_months(spark):
    dates = [
        date(2023, 12, 1),
        date(2024, 2, 29),
        date(2024, 3, 30),
        date(2024, 3, 31),
        None,
    ]
    assert evaluate_expression(
        spark, age_months("DATE '2024-01-31'", "x"), "date", dates
    ) == [0, 0, 1, 2, None]


def test_one_decimal_rounds_decimal_representation_half_away_from_zero(spark):
    assert evaluate_expression(
        spark, one_decimal("x"), "double", [1.15, -0.25, -0.04, 7, 1e40]
    ) == [
        "1.2",
        "-0.3",
        "0.0",
        "7.0",
        f"{10**40}.0",
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's \\n ${x} \"\n",
        0.1,
        -3,
        True,
        None,
        Decimal("1.50"),
        date(2024, 2, 29),
        parse_utc("2024-02-29T01:02:03"),
        ["a"],
    ]
    row = collect_rows(
        spark.range(1).selectExpr(
            *(f"{literal(value)} AS v{index}" for index, value in enumerate(values))
        )
    )[0]
    assert list(row.values()) == values
    assert literal(datetime(2024, 1, 1)) == literal(parse_utc("2024-01-01"))


def test_normal_cdf_matches_standard_library(spark):
    z_scores = [-40, -2.5, -0.1, 0, 1, 6]
    assert evaluate_expression(
        spark, normal_cdf("x"), "double", z_scores
    ) == pytest.approx([NormalDist().cdf(z) for z in z_scores], abs=1e-7)


def test_triangular_samples_have_expected_range_and_mean(spark):
    samples_df = spark.range(100_000).selectExpr(
        f"{triangular(uniform(1, 'id'), '10', '20', '60')} AS y"
    )
    low, mean, high, fraction_below_mode = samples_df.selectExpr(
        "min(y)", "avg(y)", "max(y)", "avg(int(y < 20))"
    ).first()
    assert 10 <= low and high <= 60
    assert (mean, fraction_below_mode) == pytest.approx((30, 0.2), rel=0.02)
