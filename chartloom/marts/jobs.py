"""Jobs that build the operational marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.events.envelopes import deduplicate_events, parse_envelopes_for_topics
from chartloom.marts import alerts, features, labs, sketches, stages, stays
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.scratch import materialize
from chartloom.sources.store import open_store
from chartloom.streaming.board import STAGES


def length_of_stay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the daily length-of-stay mart, with the share of emergency visits admitted within 24 hours."""
    mart = stays.compute_daily_stay_lengths(Extract(spark, data_dir).encounters)
    return open_store(spark, out, "stay-lengths").replace("daily_stay_lengths", mart)


def return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emergency return visits, readmissions, and handoffs from emergency to primary care."""
    return stays.return_visits(Extract(spark, data_dir).encounters)


def daily_bed_census(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Build the midnight census of occupied inpatient beds per organization and day."""
    census = stays.compute_bed_census(Extract(spark, data_dir).encounters, now)
    return open_store(spark, out, "census").replace("bed_census", census)


def capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Compare midnight occupancy with its trailing baseline, and publish an insight where it is unusually high."""
    occupancy = materialize(
        alerts.detect_high_occupancy(
            stays.compute_bed_census(Extract(spark, data_dir).encounters, now)
        )
    )
    open_store(spark, out, "capacity").replace(
        "insights", alerts.build_capacity_insights(occupancy, now)
    )
    return occupancy


def discharge_followups(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Track follow-up visits within two weeks of inpatient discharge, and publish reminders for those still due."""
    extract = Extract(spark, data_dir)
    followups = materialize(
        alerts.discharge_followups(extract.encounters, extract.patients, now)
    )
    open_store(spark, out, "followups").replace(
        "insights", alerts.build_followup_insights(followups, now)
    )
    return followups


def vital_sign_trends(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute daily means per patient and vital sign, with a rolling mean and slope (seven days by default)."""
    return features.vital_sign_trends(Extract(spark, data_dir).observations, days)


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct emergency visits from events, with the time between arrival, triage, bed and discharge."""
    return stages.compute_visit_stages(
        deduplicate_events(
            parse_envelopes_for_topics(
                Extract(spark, data_dir).bus_messages, list(STAGES)
            )
        )
    )


def lab_insights(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Publish insights comparing each lab result with its point-in-time reference range, with a seven-day trend."""
    extract = Extract(spark, data_dir)
    lab_results = materialize(
        labs.explain_lab_results(
            extract.observations, extract.patients, extract.concepts
        )
    )
    open_store(spark, out, "lab-insights").replace(
        "insights", labs.build_explainer_insights(lab_results, now)
    )
    return lab_results.drop("range_low", "range_high")


def chest_pain_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a new version of the feature table for emergency chest pain; earlier versions stay readable."""
    extract = Extract(spark, data_dir)
    feature_table = features.chest_pain_features(
        extract.encounters,
        extract.patients,
        extract.observations,
        extract.clinical_entries,
    )
    return open_store(spark, out, "chest-pain").replace(
        "chest_pain_features", feature_table
    )


def approx_patients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per organization and year, with subtotals."""
    return sketches.estimate_patients_served(Extract(spark, data_dir).encounters)


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly 2.5th, 50th and 97.5th percentiles of each measurement, to review reference ranges."""
    return sketches.estimate_measurement_percentiles(
        Extract(spark, data_dir).observations
    )
