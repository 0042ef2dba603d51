"""Growth chart z-scores and percentiles for children, using the LMS method (Cole, 1990)."""

from pyspark.sql import DataFrame

from chartloom.functions.clinical import BMI, HEIGHT, HAS_FINITE_VALUE, WEIGHT
from chartloom.functions.numbers import normal_cdf
from chartloom.functions.sql import cols, is_in
from chartloom.functions.times import age_months
from chartloom.operators.joins import lookup_join

MEASURES = {"height": HEIGHT, "weight": WEIGHT, "bmi": BMI}

WEIGHT_FOR_LENGTH_MONTHS = 36
OFF_THE_CHART_PERCENTILE = 99


def build_growth_sessions(patients: DataFrame, observations: DataFrame) -> DataFrame:
    """Pivot observations to one row per known patient and time, with height, weight, bmi, gender and age_months."""
    max_by_measure = {
        name: f"max(value_num) FILTER (WHERE code = '{code}')"
        for name, code in MEASURES.items()
    }
    return (
        observations.where(f"{is_in('code', MEASURES.values())} AND {HAS_FINITE_VALUE}")
        .groupBy("patient_id", "observed_at")
        .agg(*cols(**max_by_measure))
        .join(patients.select("patient_id", "gender", "birth_date"), "patient_id")
        .selectExpr(
            "* EXCEPT (birth_date)",
            f"{age_months('birth_date', 'observed_at')} AS age_months",
        )
    )


def compute_growth_percentiles(sessions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Compute the z-score and percentile of each measurement for age, and of weight-for-length for infants."""
    chart_points = (
        concepts.where(is_in("code", MEASURES.values()))
        .selectExpr("code AS chart", "posexplode(growth_chart) AS (listed, point)")
        .select("chart", "listed", "point.*")
    )
    by_age = chart_points.groupBy("chart", "gender", "age_months").agg(
        *cols(for_age="min_by(struct(l, m, s), listed)")
    )
    by_length = (
        chart_points.where(f"chart = '{WEIGHT}' AND length_cm IS NOT NULL")
        .groupBy("gender")
        .agg(
            *cols(
                lengths="sort_array(collect_list(struct(length_cm, listed, struct(l, m, s) AS curve)))"
            )
        )
    )
    infant_weight = f"IF(age_months <= {WEIGHT_FOR_LENGTH_MONTHS} AND height IS NOT NULL, weight, NULL)"
    stack_args = ", ".join(
        [
            *(f"'{code}', {name}" for name, code in MEASURES.items()),
            f"'weight_for_length', {infant_weight}",
        ]
    )
    values = sessions.selectExpr(
        "*", f"stack({len(MEASURES) + 1}, {stack_args}) AS (chart, x)"
    ).where("x IS NOT NULL")
    length_curve = "get(filter(lengths, step -> step.length_cm > height), 0).curve"
    z_score = "IF(curve.l = 0, ln(x / curve.m) / curve.s, try_divide(pow(x / curve.m, curve.l) - 1, curve.l * curve.s))"
    with_age_curve = lookup_join(values, by_age, ["chart", "gender", "age_months"])
    return (
        lookup_join(
            with_age_curve, by_length, ["gender"], where="chart = 'weight_for_length'"
        )
        .where("for_age IS NOT NULL OR chart = 'weight_for_length'")
        .select("*", *cols(curve=f"coalesce(for_age, {length_curve})"))
        .select(
            "patient_id",
            "observed_at",
            "chart",
            *cols(
                z=f"IF(x > 0 AND curve.m > 0 AND curve.s > 0, nanvl({z_score}, NULL), NULL)",
                percentile=f"IF(curve IS NULL, {OFF_THE_CHART_PERCENTILE}, 100 * {normal_cdf('z')})",
            ),
        )
    )
