"""Patient demographics: population counts and socioeconomic status."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.clinical import is_living
from chartloom.functions.numbers import clamp, is_finite
from chartloom.functions.sql import cols, case_when
from chartloom.sources.scratch import materialize

# Lower and upper bounds for normalizing annual income.
POVERTY_INCOME = 11_000
HIGH_INCOME = 75_000

# Minimum score for each socioeconomic category.
_CATEGORY_THRESHOLDS = (
    ("High", "0.66D"),
    ("Middle", "0.25D"),
    ("Low", "double('-inf')"),
)

_INCOME_LEVEL = clamp(
    f"(income - {POVERTY_INCOME}D) / {HIGH_INCOME - POVERTY_INCOME}", 0, 1
)
_WEIGHTED_SCORE = f"(0.2D * {_INCOME_LEVEL} + 0.7D * education + 0.1D * occupation)"
_SCORE = f"IF({is_finite('education')} AND {is_finite('occupation')}, {_WEIGHTED_SCORE}, NULL)"


def socioeconomic_category() -> str:
    """Return SQL for a patient's category. The score is rounded to avoid floating-point error at the thresholds."""
    return case_when(
        (f"round({_SCORE}, 9) >= {threshold}", f"'{name}'")
        for name, threshold in _CATEGORY_THRESHOLDS
    )


def compute_socioeconomic_scores(patients: DataFrame) -> DataFrame:
    """Compute income level, score and category per patient; each is null if any of its inputs is missing."""
    return patients.select(
        "patient_id",
        *cols(
            income_level=_INCOME_LEVEL, score=_SCORE, category=socioeconomic_category()
        ),
    )


def count_patients(patients: DataFrame, group_col: str, now: datetime) -> DataFrame:
    """Count living and deceased patients by `group_col`, appending a total row marked by `is_total`."""
    group_counts = materialize(
        patients.groupBy(group_col).agg(
            *cols(patients="count(*)", alive=f"count_if({is_living(now)})")
        )
    )
    total = group_counts.agg(
        *cols(
            patients="coalesce(sum(patients), 0)",
            alive="coalesce(sum(alive), 0)",
            is_total="true",
        )
    )
    counts = group_counts.selectExpr("*", "false AS is_total").unionByName(
        total, allowMissingColumns=True
    )
    return counts.withColumn("everyone", total.select("patients").scalar()).selectExpr(
        "is_total",
        group_col,
        "patients",
        "alive",
        "patients - alive AS dead",
        "100 * patients / everyone AS percent",
    )
