import math
from collections import Counter
from datetime import date, timedelta

import pytest

from chartloom.population import growth_errors, jobs
from tests.support import plain_scores
from tests.support.plain_json import group_by
from tests.support.tables import (
    NOW,
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_rows,
    read_output_table,
    write_extract,
)

TREATMENT_COLUMN = "blood_pressure_controlled"
SESSIONS_SCHEMA = "patient_id string, observed_at timestamp, age_months int, height double, weight double, bmi double"


def scores(job, spark, input_dir, profiles) -> list:
    """Return (points, risk) for each patient profile, or None if the job omits the patient.

    Each profile is a tuple of gender, age, flags, systolic pressure, cholesterol and HDL.
    """
    patients, observations = [], []
    for patient_id, (gender, age, flags, *values) in enumerate(profiles):
        patients.append(
            {
                "patient_id": str(patient_id),
                "gender": gender,
                "birth_date": date(2026 - age, 1, 1),
                "flags": flags,
            }
        )
        for code, value in zip(("8480-6", "L001", "L002"), values):
            for day_offset, reading in (
                (-1, 999),
                (0, value),
                (0, value - 50),
                (0, math.inf),
                (1, 999),
            ):
                observations.append(
                    {
                        "patient_id": str(patient_id),
                        "observed_at": NOW + timedelta(day_offset),
                        "code": code,
                        "value_num": reading,
                    }
                )
    result = job(
        spark, write_extract(input_dir, patients=patients, observations=observations)
    ).collect()
    scores_by_patient = {row.patient_id: (row.points, row.risk) for row in result}
    return [scores_by_patient.get(patient["patient_id"]) for patient in patients]


def test_coronary_risk_matches_hand_calculated_scores(spark, tmp_path):
    cases = [
        (("M", 55, None, 135, 210, 45), (8 + 3 + 1 + 1, 0.12)),
        (
            ("F", 62, ["smoker", TREATMENT_COLUMN], 145, 250, 60),
            (10 + 3 + 2 - 1 + 5, 0.08),
        ),
        (("M", 45, [TREATMENT_COLUMN], 110.9, 120.9, 30.9), (3 + 0 + 2 + 0, 0.02)),
        (("M", 45, [TREATMENT_COLUMN], 111, 121, 31), (3 + 3 + 1 + 1, 0.04)),
        (("M", 10, [], 100, 100, 70), (0, 0.01)),
        (("F", 30, [], 100, 100, 70), (8, 0.005)),
        (("F", 95, ["smoker", TREATMENT_COLUMN], 200, 300, 20), (25, 0.3)),
        (("M", 55, [], 135, 210), (None, None)),
    ]
    assert scores(
        jobs.coronary_risk, spark, tmp_path, [profile for profile, _ in cases]
    ) == [score for _, score in cases]


def test_stroke_risk_matches_hand_calculated_scores(spark, tmp_path):
    all_risk_factors = [
        "smoker",
        "left_ventricular_hypertrophy",
        "diabetes",
        "coronary_heart_disease",
        "atrial_fibrillation",
    ]
    cases = [
        (("M", 19, [], 120), None),
        (("F", 39, all_risk_factors, 200), (None, 0.007)),
        (("M", 54, [], 120), (None, 0.019)),
        (("M", 57, [], 106.9), (0, 0.0)),
        (("M", 58, [], 107), (1 + 1, 0.03)),
        (
            ("F", 70, [TREATMENT_COLUMN, "diabetes", "atrial_fibrillation"], 135),
            (5 + 6 + 3 + 6, 0.37),
        ),
        (("M", 90, all_risk_factors, 220), (10 + 10 + 18, 0.88)),
        (("F", 70, []), (None, None)),
    ]
    assert scores(
        jobs.stroke_risk, spark, tmp_path, [profile for profile, _ in cases]
    ) == [score for _, score in cases]


@pytest.mark.parametrize("extract", ["medium_dir", "awkward_dir"])
def test_growth_percentiles(spark, request, extract):
    input_dir = request.getfixturevalue(extract)
    assert_same_rows(
        jobs.growth_percentiles(spark, input_dir),
        plain_scores.compute_growth_percentiles(input_dir),
        tolerance=1e-5,
    )


@pytest.mark.parametrize(
    ("error", "heights", "weights"),
    [
        ("weight_unit", [123.5, None, 130], [22.05, 8.5 * 2.205, 26.46]),
        ("height_transpose", [132.5, None, 103], [10, 8.5, 12]),
        ("weight_transpose", [123.5, None, 130], [1, 80.5, 21]),
        ("weight_switch", [10, 8.5, 12], [123.5, None, 130]),
        ("height_extreme", [1235, None, 1300], [10, 8.5, 12]),
        ("height_carried_forward", [123.5, None, 123.5], [10, 8.5, 12]),
    ],
)
def test_injects_each_growth_error_at_100_percent_rate(spark, error, heights, weights):
    measurements = [
        (30, 123.5, 10, 10 / 1.235**2),
        (31, None, 8.5, None),
        (251, 130, 12, 12 / 1.3**2),
        (252, 180, 80, 25),
    ]
    sessions_df = create_dataframe(
        spark,
        SESSIONS_SCHEMA,
        [
            ("p", NOW + timedelta(day), *values)
            for day, values in enumerate(measurements)
        ],
    )
    rows = collect_rows(growth_errors.inject_errors(sessions_df, 0, {error: 1}))
    values = {
        (row["code"], (row["observed_at"] - NOW).days): row["value_num"] for row in rows
    }
    assert [values.get(("8302-2", day)) for day in range(4)] == pytest.approx(
        [*heights, None]
    )
    assert [values.get(("29463-7", day)) for day in range(4)] == pytest.approx(
        [*weights, None]
    )
    assert values["39156-5", 2] == pytest.approx(weights[2] / (heights[2] / 100) ** 2)
    assert all(
        bool(row["errors"]) == (row["value_num"] != row["true_value"]) for row in rows
    )


def test_growth_errors_match_expected_rates_and_are_deterministic(
    spark, splitting_spark, large_dir
):
    rows = collect_rows(jobs.inject_growth_errors(spark, large_dir))
    assert_same_rows(jobs.inject_growth_errors(splitting_spark, large_dir), rows)
    heights = [row for row in rows if row["code"] == "8302-2"]
    originals = {
        (row["patient_id"], row["observed_at"]): row
        for row in heights
        if row["copy_no"] == 0
    }
    duplicates = [row for row in heights if row["copy_no"] == 1]
    height_errors = [
        row["true_value"] - row["value_num"]
        for row in originals.values()
        if row["errors"] == "absolute"
    ]
    assert len(duplicates) / len(originals) == pytest.approx(0.1248, abs=0.02)
    assert sum("absolute" in row["errors"] for row in originals.values()) / len(
        originals
    ) == pytest.approx(0.0233, abs=0.01)
    assert all(
        abs(
            row["value_num"]
            - originals[row["patient_id"], row["observed_at"]]["value_num"]
        )
        <= 0.5
        for row in duplicates
    )
    assert 3 <= min(height_errors) and max(height_errors) <= 6
    with pytest.raises(ValueError, match="unknown error types"):
        jobs.inject_growth_errors(spark, large_dir, rates={"typo": 1})


def test_city_sampling_is_weighted_by_population(spark, large_dir):
    places = [
        place
        for place in read_rows(large_dir, "places")
        if (place["population"] or 0) > 0
    ]
    assignments = collect_rows(jobs.assign_weighted_city(spark, large_dir))
    assert len(assignments) == len(read_rows(large_dir, "patients"))
    for province, rows in group_by(assignments, lambda row: row["province"]).items():
        weights = {
            place["place_id"]: place["population"]
            for place in places
            if place["province"] == province
        }
        counts = Counter(row["place_id"] for row in rows)
        assert set(counts) <= set(weights or [None]) and {
            row["candidates"] for row in rows
        } == {len(weights)}
        for place_id, weight in weights.items():
            expected_count = len(rows) * weight / sum(weights.values())
            assert (
                abs(counts[place_id] - expected_count)
                <= 5 * math.sqrt(expected_count) + 5
            )


def test_random_provider_samples_uniformly_within_initial_radius(spark, tmp_path):
    patients = [
        {"patient_id": str(patient_id), "lat": 0.0, "lon": 0.0}
        for patient_id in range(900)
    ]
    sites = [
        (0.3, "emergency"),
        (-0.4, "emergency"),
        (0.5, "emergency"),
        (0.51, "emergency"),
        (0.1, "wellness"),
    ]
    organizations = [
        {"organization_id": str(lat), "lat": lat, "lon": 0.0, "services": [service]}
        for lat, service in sites
    ]
    assignments_df = jobs.random_provider(
        spark, write_extract(tmp_path, patients=patients, organizations=organizations)
    )
    assert Counter(
        row.organization_id for row in assignments_df.collect()
    ) == pytest.approx({"0.3": 300, "-0.4": 300, "0.5": 300}, abs=60)


def test_daily_doses_are_pivoted_by_age_band(spark, tmp_path, out):
    reports = [
        {
            "report_date": date(2025, 1, day),
            "age_band": band,
            "doses_to_date": total,
            "pct": total / 2,
        }
        for band, totals in (("18-64", (10, 15, 14, 20)), ("65+ (est.)", (7,)))
        for day, total in enumerate(totals, 1)
    ]
    jobs.daily_dose_shares(
        spark,
        write_extract(
            tmp_path / "in", places=[{"place_id": 1, "dose_reports": reports}]
        ),
        out,
    )
    daily_doses = sorted(
        read_output_table(spark, out, "daily_doses"), key=lambda row: row["report_date"]
    )
    assert [(row["18-64"], row["65+ (est.)"]) for row in daily_doses] == [
        (10, 7),
        (5, None),
        (0, None),
        (6, None),
    ]
    assert {
        row["age_band"]: row["latest_pct"]
        for row in read_output_table(spark, out, "latest_pct")
    } == {
        "18-64": 10,
        "65+ (est.)": 3.5,
    }
