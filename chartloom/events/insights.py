"""Insights: derived findings published with a validity period and provenance."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events import shapes
from chartloom.functions.sql import literal, record
from chartloom.functions.times import format_iso_instant, format_utc
from chartloom.sources.layout import text_lines
from chartloom.sources.store import Output

INSIGHT_SCHEMA = shapes.ObjectSchema(
    {
        "insight_id": shapes.TEXT,
        "insight_type": shapes.TEXT,
        "valid_from": shapes.INSTANT,
        "valid_until": shapes.INSTANT.or_null(),
        "provenance": shapes.ObjectSchema(
            {
                "logic_id": shapes.TEXT,
                "inputs_span": shapes.TEXT,
                "last_refresh_ts": shapes.INSTANT,
            },
            extensible=True,
        ),
        "payload": shapes.ANY_OBJECT,
    },
    extensible=True,
)


def build_insight_documents(
    findings: DataFrame,
    insight_type: str,
    *,
    about: Sequence[str],
    valid_from: str,
    valid_until: str,
    inputs_from: str,
    provenance: Mapping[str, str],
    payload: Sequence[str],
    now: datetime,
) -> Output:
    """Build NDJSON output with one insight per finding.

    The ID depends only on the type and the `about` key columns, so a rerun updates an insight instead
    of duplicating it. `provenance` must include `logic_id`. Its values, `valid_from`, `valid_until`
    and `inputs_from` are SQL expressions.
    """
    key_exprs = ", ".join(f"string({column})" for column in about)
    document = record(
        insight_id=f"sha2(to_json(array({literal(insight_type)}, {key_exprs})), 256)",
        insight_type=literal(insight_type),
        valid_from=format_iso_instant(valid_from),
        valid_until=format_iso_instant(valid_until),
        provenance=record(
            **provenance,
            inputs_span=f"concat('[', {format_iso_instant(inputs_from)}, ',', {format_iso_instant(valid_from)}, ']')",
            last_refresh_ts=literal(format_utc(now)),
        ),
        payload=f"struct({', '.join([*about, *payload])})",
    )
    return text_lines(findings, f"to_json({document})")
