"""Ten-year cardiovascular risk from simplified Framingham point tables.

The scores are for describing synthetic populations and are not validated clinical tools.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from chartloom.cohorts.point_in_time import with_latest_readings
from chartloom.functions.clinical import (
    BMI,
    CHOLESTEROL,
    HDL,
    SYSTOLIC,
    has_flag,
    is_living,
)
from chartloom.functions.numbers import clamp
from chartloom.functions.sql import cols, case_when, literal
from chartloom.functions.times import age_years


class BySex(NamedTuple):
    """A sex-specific constant or lookup table."""

    male: object
    female: object

    def __str__(self) -> str:
        """Return SQL that selects the value for the row's `gender`."""
        return f"IF(gender = 'M', {literal(self.male)}, {literal(self.female)})"


# Coronary heart disease. Each *_STARTS tuple lists the lower bound of every band except the first. The second
# band of each measurement is twice as wide as in the published tables, which start it at 160, 40 and 120.
_AGE_STARTS = (25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75)
_DECADE_STARTS = (30, 40, 50, 60, 70)
_CHOLESTEROL_STARTS = (121, 200, 240, 280)
_HDL_STARTS = (31, 50, 60)
_SYSTOLIC_STARTS = (111, 130, 140, 150, 160)
_AGE_POINTS = BySex(
    (-9, -9, -9, -4, 0, 3, 6, 8, 10, 11, 12, 13),
    (-7, -7, -7, -3, 0, 3, 6, 8, 10, 12, 14, 16),
)
_CHOLESTEROL_POINTS_BY_DECADE = BySex(
    (
        (0, 4, 7, 9, 11),
        (0, 4, 7, 9, 11),
        (0, 3, 5, 6, 8),
        (0, 2, 3, 4, 5),
        (0, 1, 1, 2, 3),
        (0, 0, 0, 1, 1),
    ),
    (
        (0, 4, 8, 11, 13),
        (0, 4, 8, 11, 13),
        (0, 3, 6, 8, 10),
        (0, 2, 4, 5, 7),
        (0, 1, 2, 3, 4),
        (0, 1, 1, 2, 2),
    ),
)
_SMOKING_POINTS_BY_DECADE = BySex((8, 8, 5, 3, 1, 1), (9, 9, 7, 4, 2, 1))
_HDL_POINTS = (2, 1, 0, -1)
_TREATED_SYSTOLIC_POINTS = BySex((0, 1, 2, 2, 2, 3), (0, 3, 4, 5, 5, 6))
_UNTREATED_SYSTOLIC_POINTS = BySex((0, 0, 1, 1, 1, 2), (0, 1, 2, 3, 3, 4))
_MIN_CORONARY_POINTS = BySex(0, 8)
_MAX_CORONARY_POINTS = BySex(17, 25)
_CORONARY_RISK = BySex(
    (
        0.01,
        0.01,
        0.01,
        0.01,
        0.01,
        0.02,
        0.02,
        0.03,
        0.04,
        0.05,
        0.06,
        0.08,
        0.1,
        0.12,
        0.16,
        0.2,
        0.25,
        0.3,
    ),
    (
        0.005,
        0.01,
        0.01,
        0.01,
        0.01,
        0.02,
        0.02,
        0.03,
        0.04,
        0.05,
        0.06,
        0.08,
        0.11,
        0.14,
        0.17,
        0.22,
        0.27,
        0.3,
    ),
)

# Atrial fibrillation: points for five-year age bands from 45, and the risk for 0 to 10 points.
_FIBRILLATION_AGE_STARTS = (50, 55, 60, 65, 70, 75, 80, 85)
_FIBRILLATION_AGE_POINTS = BySex(
    (1, 2, 3, 4, 5, 6, 7, 7, 8), (-3, -2, 0, 1, 3, 4, 6, 7, 8)
)
_FIBRILLATION_RISK = (0.01, 0.02, 0.02, 0.03, 0.04, 0.06, 0.08, 0.12, 0.16, 0.22, 0.3)

# Stroke: the under-40 and under-55 age groups use prevalence rates. Older patients score one point per age or
# systolic threshold exceeded, plus points per flag. Risk is indexed by total points, starting at 0.
_STROKE_PREVALENCE = {40: BySex(0.002, 0.007), 55: BySex(0.019, 0.022)}
_STROKE_AGE_LIMITS = BySex(
    (57, 60, 63, 66, 69, 73, 76, 79, 82, 85), (57, 60, 63, 65, 68, 71, 74, 77, 79, 82)
)
_STROKE_UNTREATED_LIMITS = BySex(
    (106, 116, 126, 136, 146, 156, 166, 176, 185, 196),
    (95, 107, 119, 131, 144, 156, 168, 181, 193, 205),
)
_STROKE_TREATED_LIMITS = BySex(
    (106, 113, 118, 124, 130, 136, 143, 151, 162, 177),
    (95, 107, 114, 120, 126, 132, 140, 149, 161, 205),
)
_STROKE_FLAG_POINTS = {
    "smoker": BySex(3, 3),
    "left_ventricular_hypertrophy": BySex(5, 5),
    "diabetes": BySex(2, 3),
    "coronary_heart_disease": BySex(4, 2),
    "atrial_fibrillation": BySex(4, 6),
}
_STROKE_RISK = BySex(
    (
        0.0,
        0.03,
        0.03,
        0.04,
        0.04,
        0.05,
        0.05,
        0.06,
        0.07,
        0.08,
        0.1,
        0.11,
        0.13,
        0.15,
        0.17,
        0.2,
        0.22,
        0.26,
        0.29,
        0.33,
        0.37,
        0.42,
        0.47,
        0.52,
        0.57,
        0.63,
        0.68,
        0.74,
        0.79,
        0.84,
        0.88,
    ),
    (
        0.0,
        0.01,
        0.01,
        0.02,
        0.02,
        0.02,
        0.03,
        0.04,
        0.04,
        0.05,
        0.06,
        0.08,
        0.09,
        0.11,
        0.13,
        0.16,
        0.19,
        0.23,
        0.27,
        0.32,
        0.37,
        0.43,
        0.5,
        0.57,
        0.64,
        0.71,
        0.78,
        0.84,
    ),
)

_IS_BP_TREATED = has_flag("blood_pressure_controlled")


def _lookup_by_band(table: object, value: str, lower_bounds: Sequence[int]) -> str:
    """Return SQL that looks up the `table` entry for the band containing `value`; null if `value` is null."""
    return f"get({table}, {' + '.join(f'int({value} >= {bound})' for bound in lower_bounds)})"


def _filter_living_patients(
    patients: DataFrame, now: datetime, from_age: int = 0
) -> DataFrame:
    patients_with_age = patients.select(
        "patient_id",
        "gender",
        "flags",
        "death_date",
        *cols(age=age_years("birth_date", literal(now))),
    )
    return patients_with_age.where(f"{is_living(now)} AND age >= {from_age}")


def coronary_risk(
    patients: DataFrame, observations: DataFrame, now: datetime
) -> DataFrame:
    """Return coronary points, risk and inputs per living patient. Scores are null if a reading is missing."""
    patient_readings = with_latest_readings(
        _filter_living_patients(patients, now),
        observations,
        now,
        cholesterol=CHOLESTEROL,
        hdl=HDL,
        systolic=SYSTOLIC,
    )
    systolic_points = f"IF({_IS_BP_TREATED}, {_TREATED_SYSTOLIC_POINTS}, {_UNTREATED_SYSTOLIC_POINTS})"
    point_terms = (
        _lookup_by_band(_AGE_POINTS, "age", _AGE_STARTS),
        _lookup_by_band(
            _lookup_by_band(_CHOLESTEROL_POINTS_BY_DECADE, "age", _DECADE_STARTS),
            "cholesterol",
            _CHOLESTEROL_STARTS,
        ),
        f"IF({has_flag('smoker')}, {_lookup_by_band(_SMOKING_POINTS_BY_DECADE, 'age', _DECADE_STARTS)}, 0)",
        _lookup_by_band(literal(_HDL_POINTS), "hdl", _HDL_STARTS),
        _lookup_by_band(systolic_points, "systolic", _SYSTOLIC_STARTS),
    )
    return patient_readings.select("*", *cols(total=" + ".join(point_terms))).select(
        "patient_id",
        "age",
        "cholesterol",
        "hdl",
        "systolic",
        *cols(
            points=clamp("total", _MIN_CORONARY_POINTS, _MAX_CORONARY_POINTS),
            risk=f"get({_CORONARY_RISK}, points - {_MIN_CORONARY_POINTS})",
        ),
    )


def fibrillation_risk(
    patients: DataFrame, observations: DataFrame, now: datetime
) -> DataFrame:
    """Compute points and risk for living, undiagnosed patients aged 45 or older with BMI and systolic readings."""
    at_risk = _filter_living_patients(patients, now, from_age=45).where(
        f"NOT {has_flag('atrial_fibrillation')}"
    )
    age_points = _lookup_by_band(
        _FIBRILLATION_AGE_POINTS, "age", _FIBRILLATION_AGE_STARTS
    )
    return (
        with_latest_readings(at_risk, observations, now, bmi=BMI, systolic=SYSTOLIC)
        .where("bmi IS NOT NULL AND systolic IS NOT NULL")
        .select(
            "patient_id",
            *cols(
                total=f"{age_points} + int(bmi >= 30) + int(systolic >= 160) + int({_IS_BP_TREATED})"
            ),
        )
        .select(
            "patient_id",
            *cols(
                points=clamp("total", 0, len(_FIBRILLATION_RISK) - 1),
                risk=f"get({literal(_FIBRILLATION_RISK)}, points)",
            ),
        )
    )


def stroke_risk(
    patients: DataFrame, observations: DataFrame, now: datetime
) -> DataFrame:
    """Compute risk for living patients aged 20 or older; null without a systolic reading. Points start at age 55."""
    patient_readings = with_latest_readings(
        _filter_living_patients(patients, now, from_age=20),
        observations,
        now,
        systolic=SYSTOLIC,
    )
    systolic_thresholds = (
        f"IF({_IS_BP_TREATED}, {_STROKE_TREATED_LIMITS}, {_STROKE_UNTREATED_LIMITS})"
    )
    point_terms = (
        f"size(filter({_STROKE_AGE_LIMITS}, bound -> age > bound))",
        f"size(filter({systolic_thresholds}, bound -> floor(systolic) > bound))",
        *(
            f"IF({has_flag(flag)}, {points}, 0)"
            for flag, points in _STROKE_FLAG_POINTS.items()
        ),
    )
    risk = case_when(
        [
            ("systolic IS NULL", "NULL"),
            *(
                (f"age < {age_limit}", str(rate))
                for age_limit, rate in _STROKE_PREVALENCE.items()
            ),
        ],
        otherwise=f"get({_STROKE_RISK}, least(points, size({_STROKE_RISK}) - 1))",
    )
    points = f"IF(age >= {max(_STROKE_PREVALENCE)} AND systolic IS NOT NULL, {' + '.join(point_terms)}, NULL)"
    return patient_readings.select(
        "patient_id", "age", "systolic", *cols(points=points, risk=risk)
    )
