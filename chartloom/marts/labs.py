"""Interpretation of lab results against reference ranges."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events.insights import build_insight_documents
from chartloom.functions.clinical import IS_LAB, HAS_FINITE_VALUE
from chartloom.functions.sql import cols, case_when
from chartloom.functions.times import age_years
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import Last, SplitWindow
from chartloom.sources.store import Output

TREND_DAYS = 7
VALID_DAYS = 14


def explain_lab_results(
    observations: DataFrame, patients: DataFrame, concepts: DataFrame
) -> DataFrame:
    """Flag each lab result against its reference range and add its recent trend.

    Uses the latest range version that applied to the patient at observation time.
    """
    series_keys = ["patient_id", "code"]
    readings = observations.where(f"{IS_LAB} AND {HAS_FINITE_VALUE}")
    results = SplitWindow.fit(readings, series_keys, ["observed_at"]).running(
        readings.groupBy(*series_keys, "observed_at").agg(
            *cols(value_num="max(value_num)")
        ),
        previous_at=Last("observed_at", before=True),
        previous_value=Last("value_num", before=True),
    )
    is_match = """norm.gender = gender AND age BETWEEN norm.age_low AND norm.age_high
        AND observed_at BETWEEN norm.valid_from AND norm.valid_to"""
    candidate = "struct(norm.range_version AS version, -listed AS earliness, norm.low AS low, norm.high AS high)"
    flag = case_when(
        [
            ("normal IS NULL", "'unknown'"),
            ("value_num < normal.low", "'low'"),
            ("value_num > normal.high", "'high'"),
        ],
        "'normal'",
    )
    direction = case_when(
        [
            ("value_num > previous_value", "'up'"),
            ("value_num < previous_value", "'down'"),
        ],
        "'flat'",
    )
    return (
        lookup_join(
            results,
            patients.select("patient_id", "gender", "birth_date"),
            ["patient_id"],
        )
        .selectExpr("*", f"{age_years('birth_date', 'observed_at')} AS age")
        .join(concepts.select("code", "ref_ranges"), "code", "left")
        .selectExpr(
            "*",
            f"array_max(transform(ref_ranges, (norm, listed) -> IF({is_match}, {candidate}, NULL))) AS normal",
        )
        .select(
            *series_keys,
            "observed_at",
            "value_num",
            *cols(
                range_version="normal.version",
                range_low="normal.low",
                range_high="normal.high",
                flag=flag,
                trend_7d=f"IF(previous_at >= observed_at - INTERVAL {TREND_DAYS} DAYS, {direction}, NULL)",
                valid_until=f"observed_at + INTERVAL {VALID_DAYS} DAYS",
            ),
        )
    )


def build_explainer_insights(lab_results: DataFrame, now: datetime) -> Output:
    """Build one `lab.explainer` insight per result, recording the reference range version in its provenance."""
    return build_insight_documents(
        lab_results,
        "lab.explainer",
        about=["patient_id", "code", "observed_at"],
        valid_from="observed_at",
        valid_until="valid_until",
        inputs_from=f"(observed_at - INTERVAL {TREND_DAYS} DAYS)",
        provenance={
            "logic_id": "concat('lab.explainer/ranges-', coalesce(concat('v', range_version), 'none'))",
            "range_version": "range_version",
        },
        payload=["value_num", "range_low", "range_high", "flag", "trend_7d"],
        now=now,
    )
