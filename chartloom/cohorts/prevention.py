"""Preventive care gaps: overdue wellness visits and due vaccine doses."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.clinical import VISIT_CLASS, is_living
from chartloom.functions.sql import cols, evaluate_once, case_when, literal
from chartloom.functions.times import DAY, age_months
from chartloom.operators.joins import lookup_join

# Pairs of (exclusive age limit in months, recommended days between wellness visits). Older patients are due annually.
_VISIT_INTERVALS_BY_AGE = (
    (2, 30),
    (6, 60),
    (18, 90),
    (4 * 12, 180),
    (20 * 12, 365),
    (40 * 12, 1095),
    (50 * 12, 730),
)
_ANNUAL_INTERVAL_DAYS = 365

# Length of the catch-up window for a scheduled dose.
CATCH_UP_MONTHS = 48


def _get_living_patients_with_age(patients: DataFrame, now: datetime) -> DataFrame:
    return patients.where(is_living(now)).select(
        "patient_id",
        "birth_date",
        *cols(age_months=age_months("birth_date", literal(now))),
    )


def find_wellness_gaps(
    patients: DataFrame, encounters: DataFrame, entries: DataFrame, now: datetime
) -> DataFrame:
    """Compare days since each living patient's last wellness visit with the recommended interval for their age.

    The interval is capped at one year for patients with an open prescription.
    """
    as_of_filter = f"start_ts <= {literal(now)}"
    visits = encounters.where(f"{VISIT_CLASS} = 'wellness' AND {as_of_filter}").groupBy(
        "patient_id"
    )
    prescriptions = entries.where(
        f"kind = 'medication' AND stop_ts IS NULL AND {as_of_filter}"
    ).groupBy("patient_id")
    interval_by_age = case_when(
        (
            (f"age_months < {age_limit}", str(days))
            for age_limit, days in _VISIT_INTERVALS_BY_AGE
        ),
        str(_ANNUAL_INTERVAL_DAYS),
    )
    return (
        _get_living_patients_with_age(patients, now)
        .join(visits.agg(*cols(last_visit="max(start_ts)")), "patient_id", "left")
        .join(
            prescriptions.agg(*cols(open_prescriptions="count(*)")),
            "patient_id",
            "left",
        )
        .select(
            "patient_id",
            "last_visit",
            *cols(
                days_since=f"int((unix_micros({literal(now)}) - unix_micros(last_visit)) div {DAY})",
                recommended_days=f"least({interval_by_age}, IF(open_prescriptions > 0, {_ANNUAL_INTERVAL_DAYS}, NULL))",
                overdue="coalesce(days_since >= recommended_days, true)",
            ),
        )
    )


def find_due_doses(
    patients: DataFrame, entries: DataFrame, concepts: DataFrame, now: datetime
) -> DataFrame:
    """Return the next dose of each vaccine that is due for each living patient as of `now`.

    Scheduled doses whose catch-up window has not expired are processed in order. Each past dose
    satisfies the earliest remaining scheduled dose if it was given within that dose's catch-up window.
    """
    # A vaccine can only be due within a dose's catch-up window, so explode the eligible ages into a join key.
    eligible_ages = f"transform(array_compact(due_months), slot -> sequence(slot, slot + {CATCH_UP_MONTHS - 1}))"
    vaccines_by_age = concepts.where(
        f"first_available IS NULL OR first_available <= year({literal(now)})"
    ).selectExpr(
        "code",
        "due_months",
        f"explode(array_distinct(flatten({eligible_ages}))) AS age_months",
    )
    dose_history = (
        entries.where(f"kind = 'immunization' AND start_ts <= {literal(now)}")
        .groupBy("patient_id", "code", *cols(day="date(start_ts)"))
        .count()
        .groupBy("patient_id", "code")
        .agg(
            *cols(
                given="sum(count)",
                dose_days="sort_array(collect_list(struct(day, count)))",
            )
        )
    )
    repeated_age = (
        f"array_repeat({age_months('birth_date', 'dose.day')}, int(dose.count))"
    )
    dose_ages = (
        f"coalesce(flatten(transform(dose_days, dose -> {repeated_age})), array())"
    )
    unexpired_due_months = (
        f"sort_array(filter(due_months, slot -> age_months - slot < {CATCH_UP_MONTHS}))"
    )
    in_catch_up_window = f"age - get(slots, 0) BETWEEN 0 AND {CATCH_UP_MONTHS - 1}"
    drop_satisfied_dose = (
        f"(slots, age) -> IF({in_catch_up_window}, slice(slots, 2, size(slots)), slots)"
    )
    incomplete_series = (
        lookup_join(
            _get_living_patients_with_age(patients, now),
            vaccines_by_age,
            ["age_months"],
            "inner",
        )
        .join(dose_history, ["patient_id", "code"], "left")
        .where("coalesce(given, 0) < size(due_months)")
    )
    return (
        evaluate_once(
            incomplete_series,
            due_month=f"get(aggregate({dose_ages}, {unexpired_due_months}, {drop_satisfied_dose}), 0)",
        )
        .where("due_month <= age_months")
        .selectExpr(
            "patient_id",
            "code",
            "int(coalesce(given, 0) + 1) AS dose_no",
            "due_month",
            "age_months",
        )
    )
