"""Quality of life by calendar year, with disability weights that increase with a patient's share of uncovered care."""

from pyspark.sql import DataFrame

from chartloom.billing.claims import adjudicate, claim_lines
from chartloom.billing.coverage import coverage_periods
from chartloom.functions.numbers import triangular
from chartloom.functions.sql import cols, literal
from chartloom.functions.times import age_years
from chartloom.operators.ordered import Sum
from chartloom.operators.temporal import as_of_join
from chartloom.population.burden import AGE_WEIGHT, explode_condition_years
from chartloom.sources.extract import Extract
from chartloom.sources.layout import partition_by_date
from chartloom.sources.scratch import materialize
from chartloom.sources.store import TableStore

# Observation code, description and units for each score column.
_SCORES = {
    "qaly": ("QALY", "Quality-adjusted life years", "a"),
    "daly": ("DALY", "Disability-adjusted life years", "a"),
    "qols": ("QOLS", "Quality of life score", "{score}"),
}


def compute_yearly_scores(
    patients: DataFrame,
    entries: DataFrame,
    lines: DataFrame,
    weights: DataFrame,
    years: range,
) -> DataFrame:
    """Compute DALY, QALY and QOLS for living patients as of 1 January each year, or at birth if born that year.

    `covered_share` is the covered fraction of a patient's prior adjudicated claim `lines`, with the covered count
    floored at one. `weights` has one row per code with the low, mode and high of a triangular distribution.
    A condition's weight is that distribution's quantile at the uncovered share, so full coverage yields `low`.
    Codes missing from `weights` have zero weight.
    """
    scoring_dates = (
        patients.selectExpr(
            "patient_id",
            "birth_date",
            "death_date",
            f"explode({literal(list(years))}) AS year",
        )
        .select("*", *cols(scored_on="greatest(make_date(year, 1, 1), birth_date)"))
        .where(
            "year(scored_on) = year AND (death_date IS NULL OR scored_on < death_date)"
        )
    )
    coverage_aggs = {
        "n_covered": Sum("int(covered)"),
        "n_uncovered": Sum("int(NOT covered)"),
    }
    patient_years = materialize(
        as_of_join(
            scoring_dates,
            lines,
            ["patient_id"],
            "timestamp(scored_on)",
            "claim_ts",
            strict=True,
            **coverage_aggs,
        ).select(
            "patient_id",
            "year",
            "scored_on",
            *cols(
                covered_share="greatest(n_covered, 1) / (greatest(n_covered, 1) + n_uncovered)",
                age=age_years("birth_date", "scored_on"),
            ),
        )
    )
    # Pre-aggregate entries by weight range and year of life to bound the per-patient fan-out of the join below.
    patient_ages = (
        patient_years.groupBy("patient_id")
        .agg(*cols(age="max(age)"))
        .join(patients, "patient_id")
    )
    condition_counts = (
        explode_condition_years(
            entries.join(weights, "code"),
            patient_ages.select("patient_id", "birth_date", "age"),
        )
        .groupBy("patient_id", "a", "low", "mode", "high")
        .agg(*cols(n_entries="count(*)"))
    )
    weight_expr = triangular("(1 - covered_share)", "low", "mode", "high")
    burdens = (
        patient_years.join(condition_counts, "patient_id")
        .where("a <= age + 1")
        .groupBy("patient_id", "year", "age", "a")
        .agg(*cols(weight=f"least(1, sum(n_entries * {weight_expr}) * {AGE_WEIGHT})"))
        .groupBy("patient_id", "year")
        .agg(
            *cols(
                all_years="sum(weight)",
                latest_year="max(weight) FILTER (WHERE a = age + 1)",
            )
        )
    )
    return patient_years.join(burdens, ["patient_id", "year"], "left").select(
        *patient_years.columns,
        *cols(
            daly="coalesce(all_years, 0)",
            qaly="age - daly",
            qols="1 - coalesce(latest_year, 0)",
        ),
    )


def scores_to_observations(scores: DataFrame) -> DataFrame:
    """Unpivot each row from `compute_yearly_scores` into three rows matching the `observations` schema."""
    stack_args = ", ".join(
        f"{', '.join(map(literal, metadata))}, {column}"
        for column, metadata in _SCORES.items()
    )
    return scores.selectExpr(
        "*",
        f"stack({len(_SCORES)}, {stack_args}) AS (code, description, units, value_num)",
    ).select(
        "patient_id",
        *cols(
            observed_at="timestamp(scored_on)",
            encounter_id="string(NULL)",
            category="'survey'",
        ),
        *("code", "description", "value_num"),
        *cols(value_text="string(NULL)"),
        "units",
    )


def publish_scores(
    store: TableStore, extract: Extract, weights: DataFrame, years: range
) -> DataFrame:
    """Adjudicate claims, overwrite the `scores` and derived `observations` tables, and return the scores."""
    patients = extract.patients
    entries = extract.clinical_entries
    payers = extract.payers
    lines = adjudicate(
        claim_lines(extract.encounters, entries, coverage_periods(patients, payers)),
        payers,
    )
    weights = weights.selectExpr(
        "code", *(f"double({name}) AS {name}" for name in ("low", "mode", "high"))
    )
    with store.commit() as commit:
        commit.replace(
            "scores", compute_yearly_scores(patients, entries, lines, weights, years)
        )
        scores = commit.written("scores")
        commit.replace(
            "observations",
            partition_by_date(
                scores_to_observations(scores),
                "observed_at",
                "year",
                ["patient_id", "code"],
            ),
        )
    return scores
