import json
import math

import pytest

from chartloom.marts import jobs
from tests.support import plain_scores
from tests.support.plain_events import insight_violations
from tests.support.plain_json import group_by
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_output_table,
    read_output_ndjson,
    parse_utc,
)


def test_approx_distinct_patient_counts_are_within_tolerance(spark, large_dir):
    exact_counts = run_sql(
        large_dir,
        """SELECT organization_id, year(start_ts) AS year, count(*) AS encounters,
        count(DISTINCT patient_id) AS patients
        FROM encounters WHERE organization_id IS NOT NULL GROUP BY CUBE (1, 2)""",
    )
    estimates = {
        (row["organization_id"], row["year"]): row
        for row in collect_rows(jobs.approx_patients_served(spark, large_dir))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["organization_id"], row["year"]]
        assert estimate["encounters"] == row["encounters"]
        assert abs(estimate["patients"] - row["patients"]) <= max(
            1, 0.05 * row["patients"]
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, large_dir):
    groups = group_by(
        plain_scores.read_numeric_observations(large_dir),
        lambda row: (row["code"], row["observed_at"].year),
    )
    estimates = collect_rows(jobs.approx_lab_percentiles(spark, large_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(
            reading["value_num"] for reading in groups[row["code"], row["year"]]
        )
        assert row["readings"] == len(values)
        for column, quantile in (("p025", 0.025), ("p500", 0.5), ("p975", 0.975)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)) + 1)
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_lab_insights_are_valid_with_stable_ids_across_runs(spark, awkward_dir, out):
    results = collect_rows(
        jobs.lab_insights(spark, awkward_dir, out).select(
            "patient_id", "code", "flag", "range_version"
        )
    )
    first_run_ids = {
        insight["insight_id"] for insight in read_output_ndjson(spark, out, "insights")
    }
    jobs.lab_insights(spark, awkward_dir, out, now=parse_utc("2026-02-01"))
    insights = read_output_ndjson(spark, out, "insights")
    assert (
        len(insights) == len(first_run_ids) == len(results)
        and {insight["insight_id"] for insight in insights} == first_run_ids
    )
    assert not any(insight_violations(json.dumps(insight)) for insight in insights)
    published_records = [
        insight["payload"] | insight["provenance"] for insight in insights
    ]
    assert_same_rows(
        [
            {column: record.get(column) for column in results[0]}
            for record in published_records
        ],
        results,
    )


@pytest.mark.parametrize(
    ("job", "published"),
    [(jobs.capacity_alerts, "alert"), (jobs.discharge_followups, "status = 'due'")],
)
def test_alerts_are_published_as_valid_insights(
    spark, awkward_dir, out, job, published
):
    alert_count = job(spark, awkward_dir, out).where(published).count()
    insights = read_output_table(spark, out, "insights")
    assert len(insights) == alert_count > 0
    assert not any(insight_violations(insight["value"]) for insight in insights)
