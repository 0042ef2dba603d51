"""Feature tables for cohort studies and models."""

from pyspark.sql import DataFrame

from chartloom.functions.clinical import (
    IS_EMERGENCY,
    IS_INPATIENT,
    HAS_FINITE_VALUE,
    PULSE,
    TROPONIN,
)
from chartloom.functions.sql import cols
from chartloom.functions.times import DAY, age_years, end_micros
from chartloom.marts.stays import with_admission_flag
from chartloom.operators.joins import lookup_join, union_all
from chartloom.operators.ordered import Sum
from chartloom.operators.temporal import as_of_join, trim_overlapping_intervals
from chartloom.sources.scratch import materialize

CHEST_PAIN = "C001"
LOOKBACK_DAYS = 365


def with_demographics(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `age` as of `start_ts` and `gender`. Both are null for unmatched patients."""
    joined = lookup_join(
        visits, patients.select("patient_id", "birth_date", "gender"), ["patient_id"]
    )
    return joined.select(
        *visits.columns, *cols(age=age_years("birth_date", "start_ts")), "gender"
    )


def with_history(
    visits: DataFrame, encounters: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add `prior_ed_visits` and `prior_stays` in the year before each `start_ts`, and `active_conditions`.

    Each past visit and condition episode becomes an interval that contributes +1 at its start and -1 at
    its end. A running sum of these deltas computes all three counts in one pass.
    """
    just_after_start = "unix_micros(start_ts) + 1"
    conditions = entries.where("kind = 'condition'").select(
        "patient_id", "code", "entry_id", "start_ts", "stop_ts"
    )
    episodes = trim_overlapping_intervals(
        conditions,
        ["patient_id", "code"],
        just_after_start,
        end_micros("stop_ts"),
        "entry_id",
    )
    visit_intervals = encounters.where(f"{IS_EMERGENCY} OR {IS_INPATIENT}").select(
        "patient_id",
        *cols(
            span_start=just_after_start,
            span_stop=f"span_start + {LOOKBACK_DAYS * DAY}",
            counter=f"IF({IS_EMERGENCY}, 'prior_ed_visits', 'prior_stays')",
        ),
    )
    condition_intervals = materialize(
        episodes.selectExpr(
            "patient_id", "span_start", "span_stop", "'active_conditions' AS counter"
        )
    )
    deltas = union_all([condition_intervals, visit_intervals]).selectExpr(
        "patient_id",
        "counter",
        "stack(2, span_start, 1, span_stop, -1) AS (changed_at, change)",
    )
    counters = ("prior_ed_visits", "prior_stays", "active_conditions")
    running_sums = {
        name: Sum(f"IF(counter = '{name}', change, 0)") for name in counters
    }
    return as_of_join(
        visits,
        deltas,
        ["patient_id"],
        "start_ts",
        "timestamp_micros(changed_at)",
        **running_sums,
    )


def chest_pain_features(
    encounters: DataFrame,
    patients: DataFrame,
    observations: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Build one feature row per emergency visit for chest pain.

    Includes demographics, history, first and last pulse, peak troponin and the admission label.
    """
    visits = encounters.where(
        f"{IS_EMERGENCY} AND reason_code = '{CHEST_PAIN}'"
    ).select("encounter_id", "patient_id", "start_ts")
    pulse_agg_suffix = (
        f"(struct(observed_at, value_num)) FILTER (WHERE code = '{PULSE}')"
    )
    measurements = (
        observations.where(
            f"code IN ('{PULSE}', '{TROPONIN}') AND {HAS_FINITE_VALUE} AND encounter_id IS NOT NULL"
        )
        .groupBy("encounter_id")
        .agg(
            *cols(
                first_pulse=f"(min{pulse_agg_suffix}).value_num",
                last_pulse=f"(max{pulse_agg_suffix}).value_num",
                peak_troponin=f"max(value_num) FILTER (WHERE code = '{TROPONIN}')",
            )
        )
    )
    labelled = materialize(with_admission_flag(visits, encounters))
    return (
        with_demographics(with_history(labelled, encounters, entries), patients)
        .join(measurements, "encounter_id", "left")
        .select(
            "encounter_id",
            "age",
            "gender",
            "prior_ed_visits",
            "active_conditions",
            "first_pulse",
            "last_pulse",
            "peak_troponin",
            "admitted",
        )
    )


def vital_sign_trends(observations: DataFrame, window_days: int) -> DataFrame:
    """Compute daily means per patient and vital sign, with their rolling mean and slope over `window_days`.

    Readings are pre-aggregated by day, so a monitor that reports every second adds only one row per day
    to the window. Days without readings are omitted.
    """
    window = f"OVER (PARTITION BY patient_id, code ORDER BY unix_date(day) RANGE {int(window_days) - 1} PRECEDING)"
    return (
        observations.where(f"category = 'vital-signs' AND {HAS_FINITE_VALUE}")
        .groupBy("patient_id", "code", *cols(day="date(observed_at)"))
        .agg(*cols(readings="count(*)", mean_value="avg(value_num)"))
        .select(
            "*",
            *cols(
                rolling_mean=f"avg(mean_value) {window}",
                slope_per_day=f"regr_slope(mean_value, unix_date(day)) {window}",
            ),
        )
    )
