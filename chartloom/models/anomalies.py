"""Anomaly detection for remote monitoring readings, using per-patient baselines."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.events.insights import build_insight_documents
from chartloom.functions.clinical import (
    BREATHING_RATE,
    HAS_FINITE_VALUE,
    OXYGEN_SATURATION,
    PULSE,
)
from chartloom.functions.sql import cols, literal, is_in
from chartloom.operators.joins import lookup_join
from chartloom.sources.store import Output

MONITORED_CODES = (PULSE, BREATHING_RATE, OXYGEN_SATURATION)
MIN_TRAINING_READINGS = 30

# Scores are absolute z-scores, capped so that they stay finite for extreme values.
ANOMALY_THRESHOLD = 3
_MAX_SCORE = 1e300

_SERIES_KEYS = ["patient_id", "code"]


def get_monitor_readings(observations: DataFrame) -> DataFrame:
    """Return remote monitor readings (those with no encounter), deduplicated by patient, code and timestamp."""
    return (
        observations.where(
            f"encounter_id IS NULL AND {is_in('code', MONITORED_CODES)} AND {HAS_FINITE_VALUE}"
        )
        .groupBy(*_SERIES_KEYS, "observed_at")
        .agg(*cols(value_num="max(value_num)"))
    )


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each non-constant series with enough readings."""
    return (
        readings.groupBy(_SERIES_KEYS)
        .agg(
            *cols(
                readings="count(*)",
                usual="avg(value_num)",
                spread="stddev_samp(value_num)",
                learned_from="min(observed_at)",
                varies="min(value_num) < max(value_num)",
            )
        )
        .where(f"readings >= {MIN_TRAINING_READINGS} AND varies")
        .drop("varies")
    )


def score_readings(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join readings to their baselines and add `score` and `flagged`. Readings without a baseline are dropped."""
    z_score = f"round(least(try_divide(abs(value_num - usual), spread), {literal(_MAX_SCORE)}), 9)"
    return lookup_join(readings, baselines, _SERIES_KEYS, "inner").select(
        "*", *cols(score=z_score, flagged=f"score > {ANOMALY_THRESHOLD}")
    )


def build_anomaly_insights(scored: DataFrame, now: datetime) -> Output:
    """Build one `rpm.anomaly` insight per flagged reading, valid for one day."""
    return build_insight_documents(
        scored.where("flagged"),
        "rpm.anomaly",
        about=[*_SERIES_KEYS, "observed_at"],
        valid_from="observed_at",
        valid_until="(observed_at + INTERVAL 1 DAY)",
        inputs_from="learned_from",
        provenance={"logic_id": "'rpm.anomaly/z-score'"},
        payload=["value_num", "usual", "spread", "score"],
        now=now,
    )
