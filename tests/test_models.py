"""Evaluate models on holdout records from after their training cutoff."""

from datetime import timedelta
from statistics import fmean, stdev

import numpy as np
import pytest

from chartloom.models import jobs
from tests.support import plain_scores
from tests.support.plain_events import insight_violations
from tests.support.plain_json import group_by
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    read_output_table,
    parse_utc,
    write_extract,
)

INPATIENT_STAYS_SQL = (
    "encounters e WHERE lower(encounter_class) = 'inpatient' AND stop_ts >= start_ts"
)
LENGTH_OF_STAY_DAYS_SQL = "epoch(stop_ts - start_ts) / 86400"


def build_subsequent_stay_sql(condition: str) -> str:
    same_patient = (
        "s.patient_id = e.patient_id AND lower(s.encounter_class) = 'inpatient'"
    )
    return f"EXISTS (SELECT 1 FROM encounters s WHERE {same_patient} AND {condition})"


def check_classifier(
    spark,
    out: str,
    rows: list[dict],
    label_col: str,
    least_area: float,
    most_bias: float,
) -> None:
    risks = np.array([row["risk"] for row in rows])
    labels = np.array([row[label_col] for row in rows])
    auc = np.mean(np.sign(risks[labels, None] - risks[None, ~labels])) / 2 + 0.5
    assert auc >= least_area
    assert (
        abs(risks.mean() - labels.mean()) <= most_bias
        and 0 <= risks.min()
        and risks.max() <= 1
    )
    (report,) = read_output_table(spark, out, "quality")
    assert (report["model_version"], report["scored"], report["area_under_roc"]) == (
        1,
        len(rows),
        pytest.approx(auc),
    )


def test_admission_risk(spark, large_dir, out):
    scored_df = jobs.admit_risk_model(spark, large_dir, out)
    labels_sql = f"""SELECT encounter_id, {build_subsequent_stay_sql("s.start_ts BETWEEN e.start_ts AND e.start_ts + INTERVAL 1 DAY")}
        AS admitted FROM encounters e WHERE lower(encounter_class) = 'emergency' AND start_ts >= '2024-01-01'"""
    assert_same_rows(
        scored_df.select("encounter_id", "admitted"), run_sql(large_dir, labels_sql)
    )
    rows = collect_rows(scored_df)
    check_classifier(spark, out, rows, "admitted", least_area=0.74, most_bias=0.05)
    assert all(
        row["tier"]
        == ["low", "medium", "high"][(row["risk"] >= 0.2) + (row["risk"] >= 0.5)]
        for row in rows
    )
    insights = read_output_table(spark, out, "insights")
    assert len(insights) == len(rows) and not any(
        insight_violations(insight["value"]) for insight in insights
    )
    saved_model_path = read_output_table(spark, out, "quality")[0]["model_path"]
    assert_same_rows(
        jobs.admit_risk_model(spark, large_dir, out, model_path=saved_model_path), rows
    )
    assert read_output_table(spark, out, "quality")[0]["model_version"] == 2


def test_admission_risk_has_no_post_triage_data_leakage(spark, medium_dir, tmp_path):
    tables = {
        name: read_rows(medium_dir, name)
        for name in ("patients", "encounters", "observations", "clinical_entries")
    }
    for encounter in tables["encounters"]:
        encounter["stop_ts"] = None
        post_triage_ts = encounter["start_ts"] + timedelta(minutes=30, microseconds=1)
        tables["observations"].append(
            encounter
            | {"observed_at": post_triage_ts, "code": "9279-1", "value_num": 40}
        )
    rescored_df = jobs.admit_risk_model(spark, write_extract(tmp_path, **tables))
    assert_same_rows(
        rescored_df,
        collect_rows(jobs.admit_risk_model(spark, medium_dir)),
        tolerance=2e-6,
    )


def test_readmission_risk(spark, large_dir, out):
    scored_df = jobs.readmission_model(spark, large_dir, out)
    readmitted_expr = build_subsequent_stay_sql(
        "s.start_ts > e.stop_ts AND s.start_ts <= e.stop_ts + INTERVAL 30 DAY"
    )
    labels_sql = f"SELECT encounter_id, {readmitted_expr} AS readmitted FROM {INPATIENT_STAYS_SQL}"
    holdout_filter = "stop_ts >= '2024-01-01' AND stop_ts < '2025-12-02'"
    assert_same_rows(
        scored_df.drop("risk"), run_sql(large_dir, f"{labels_sql} AND {holdout_filter}")
    )
    check_classifier(
        spark,
        out,
        collect_rows(scored_df),
        "readmitted",
        least_area=0.62,
        most_bias=0.07,
    )


def test_length_of_stay_model_outperforms_median_baseline(spark, large_dir, out):
    scored_df = jobs.stay_length_model(spark, large_dir, out)
    stay_lengths = run_sql(
        large_dir,
        f"SELECT encounter_id, {LENGTH_OF_STAY_DAYS_SQL} AS actual_days FROM {INPATIENT_STAYS_SQL} AND start_ts >= '2024-01-01'",
    )
    assert_same_rows(scored_df.drop("predicted_days"), stay_lengths)
    (training_stats,) = run_sql(
        large_dir,
        f"SELECT median({LENGTH_OF_STAY_DAYS_SQL}) AS median FROM {INPATIENT_STAYS_SQL} AND stop_ts < '2024-01-01'",
    )
    mae = fmean(
        abs(row["predicted_days"] - row["actual_days"])
        for row in collect_rows(scored_df)
    )
    baseline_mae = fmean(
        abs(training_stats["median"] - row["actual_days"]) for row in stay_lengths
    )
    assert mae <= 0.85 * baseline_mae
    (report,) = read_output_table(spark, out, "quality")
    assert (
        report["mean_absolute_error"],
        report["median_baseline_error"],
    ) == pytest.approx((mae, baseline_mae), rel=0.01)


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(
    spark, large_dir, tmp_path, out
):
    forecasts_df = jobs.ed_arrival_forecast(spark, large_dir, out)
    counts_sql = """SELECT province, start_ts::DATE AS day, count(*) AS n FROM encounters
        JOIN organizations USING (organization_id) WHERE lower(encounter_class) = 'emergency' GROUP BY ALL"""
    arrivals = {
        (row["province"], row["day"]): row["n"]
        for row in run_sql(large_dir, counts_sql)
        if row["province"]
    }
    rows = collect_rows(forecasts_df)
    cutoff = parse_utc("2025-12-04")
    assert len(rows) == 28 * len({province for province, _ in arrivals})
    assert all(
        row["actual"] == arrivals.get((row["province"], row["arrival_date"]), 0)
        for row in rows
    )

    def predict_seasonal_naive(row) -> int:
        return arrivals.get(
            (
                row["province"],
                cutoff.date()
                + timedelta((row["arrival_date"] - cutoff.date()).days % 7 - 7),
            ),
            0,
        )

    mse = fmean((row["forecast"] - row["actual"]) ** 2 for row in rows)
    baseline_mse = fmean(
        (predict_seasonal_naive(row) - row["actual"]) ** 2 for row in rows
    )
    (report,) = read_output_table(spark, out, "quality")
    assert mse < baseline_mse == pytest.approx(report["last_week_baseline_error"])

    history = [
        row for row in read_rows(large_dir, "encounters") if row["start_ts"] < cutoff
    ]
    history_only_dir = write_extract(
        tmp_path / "in",
        encounters=history,
        organizations=read_rows(large_dir, "organizations"),
    )
    assert_same_rows(
        jobs.ed_arrival_forecast(spark, history_only_dir).drop("actual"),
        collect_rows(forecasts_df.drop("actual")),
    )


def test_flags_readings_that_deviate_from_patient_baseline(spark, medium_dir, out):
    monitoring_readings = [
        row
        for row in plain_scores.read_numeric_observations(medium_dir)
        if row["encounter_id"] is None
    ]
    expected, cutoff = [], parse_utc("2025-12-01")
    for (patient_id, code), rows in group_by(
        monitoring_readings, lambda row: (row["patient_id"], row["code"])
    ).items():
        series = dict(sorted((row["observed_at"], row["value_num"]) for row in rows))
        baseline_values = [
            value for observed_at, value in series.items() if observed_at < cutoff
        ]
        if (
            code in ("8867-4", "9279-1", "59408-5")
            and len(baseline_values) >= 30
            and len(set(baseline_values)) > 1
        ):
            mean = fmean(baseline_values)
            stddev = stdev(baseline_values)
            for observed_at, value in list(series.items())[len(baseline_values) :]:
                anomaly_fields = {
                    "score": abs(value - mean) / stddev,
                    "flagged": abs(value - mean) > 3 * stddev,
                }
                expected.append(
                    {
                        "patient_id": patient_id,
                        "code": code,
                        "observed_at": observed_at,
                        "value_num": value,
                    }
                    | anomaly_fields
                )
    assert_same_rows(
        jobs.monitoring_anomalies(spark, medium_dir, out), expected, tolerance=1e-8
    )
    insights = read_output_table(spark, out, "insights")
    assert len(insights) == sum(
        row["flagged"] for row in expected
    ) > 0 and read_output_table(spark, out, "baselines")
    assert not any(insight_violations(insight["value"]) for insight in insights)
