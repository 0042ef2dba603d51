"""Disability-adjusted and quality-adjusted life years."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.clinical import is_living
from chartloom.functions.sql import cols, literal
from chartloom.functions.times import DAY, age_years, elapsed

# The age weighting of the Global Burden of Disease study, for the a-th year of life.
AGE_WEIGHT = "0.1658D * a * exp(-0.04D * a)"

# A cubic fit of remaining life expectancy by age.
_REMAINING_LIFE_EXPECTANCY = (
    "0.00006D * pow(age, 3) - 0.0054D * pow(age, 2) - 0.8502D * age + 86.16D"
)


def _first_life_year_from(time: str) -> str:
    """Build SQL for the first year of life that begins at or after `time`. Year i begins on day floor(365.25 i)."""
    return f"ceil(ceil({elapsed('timestamp(birth_date)', time, DAY)}) / 365.25D)"


def explode_condition_years(entries: DataFrame, patient_ages: DataFrame) -> DataFrame:
    """Explode each condition entry into one row per year of life `a` (1-based) at whose start it was active.

    `patient_ages` provides patient_id, birth_date and the maximum `age` to include.
    """
    first = f"greatest(0, {_first_life_year_from('start_ts')})"
    last = f"least(age, {_first_life_year_from('stop_ts')} - 1)"
    return (
        entries.where("kind = 'condition'")
        .join(patient_ages, "patient_id")
        .select("*", *cols(first_year=first, last_year=last))
        .where("first_year <= last_year")
        .selectExpr("*", "explode(sequence(first_year + 1, last_year + 1)) AS a")
    )


def compute_disease_burden(
    patients: DataFrame, entries: DataFrame, concepts: DataFrame, now: datetime
) -> DataFrame:
    """Compute years lived with disability (yld), years of life lost (yll), daly, qaly and qols per patient.

    Each year of life is weighted by the conditions active when it begins. `qols` is the quality of
    life in the latest year, from 0 to 1.
    """
    patient_ages = patients.select(
        "patient_id",
        "birth_date",
        *cols(
            living=is_living(now),
            age=age_years(
                "birth_date", f"least(timestamp(death_date), {literal(now)})"
            ),
        ),
    )
    weights = concepts.where("disability_weight IS NOT NULL").select(
        "code", "disability_weight"
    )
    burdens = (
        explode_condition_years(entries.join(weights, "code"), patient_ages)
        .groupBy("patient_id", "age", "a")
        .agg(*cols(weight=f"least(1, sum(disability_weight) * {AGE_WEIGHT})"))
        .groupBy("patient_id")
        .agg(
            *cols(
                all_years="sum(weight)",
                latest_year="max(weight) FILTER (WHERE a = age + 1)",
            )
        )
    )
    return patient_ages.join(burdens, "patient_id", "left").select(
        "patient_id",
        "age",
        *cols(
            yld="coalesce(all_years, 0)",
            yll=f"IF(living, 0, {_REMAINING_LIFE_EXPECTANCY})",
            daly="yld + yll",
            qaly="age - yld",
            qols="1 - coalesce(latest_year, 0)",
        ),
    )
