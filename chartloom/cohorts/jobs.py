"""Jobs for cohort selection and health record summaries."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.cohorts import point_in_time, prevention, records
from chartloom.cohorts.rules import Rule, evaluate_rules, with_label
from chartloom.functions.clinical import GLUCOSE, SYSTOLIC
from chartloom.sources.extract import EXTRACT_TIME, Extract

# Codes for the monitored conditions, their treatments, and allergies that can contraindicate treatment.
TARGET_CONDITIONS = ("C002", "C003")
TREATMENTS = {"medication": ("M001", "M002", "M003"), "careplan": ("K001",)}
CONTRAINDICATIONS = {"allergy": ("A001", "A003")}

RAISED_GLUCOSE = 126

_OLDER_WOMAN_RULE = {
    "type": "and",
    "rules": [
        {"type": "gender", "value": "F"},
        {"type": "age", "operator": ">=", "value": 65},
    ],
}
_RISK_FACTOR_RULES = [
    {"type": "flag", "name": "smoker"},
    {"type": "active", "kind": "condition", "codes": TARGET_CONDITIONS},
    {"type": "observation", "codes": [SYSTOLIC], "operator": ">=", "value": 140},
]
OUTREACH_RULES = {
    "older_woman": _OLDER_WOMAN_RULE,
    "infant": {"type": "age", "operator": "<", "value": 24, "unit": "months"},
    "asian": {"type": "race", "value": "asian"},
    "income_unknown": {"type": "attribute", "name": "income", "operator": "is nil"},
    "not_affluent": {
        "type": "not",
        "rule": {
            "type": "attribute",
            "name": "income",
            "operator": ">",
            "value": 75000,
        },
    },
    "at_risk": {"type": "at_least", "count": 2, "rules": _RISK_FACTOR_RULES},
    "low_risk": {
        "type": "and",
        "rules": [
            {"type": "at_most", "count": 1, "rules": _RISK_FACTOR_RULES},
            {"type": "not", "rule": _OLDER_WOMAN_RULE},
        ],
    },
}


def rule_cohorts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXTRACT_TIME,
    rules: Mapping[str, Rule] = OUTREACH_RULES,
    labels: Sequence[str] = ("at_risk", "infant", "older_woman"),
) -> DataFrame:
    """Evaluate nested cohort rules and label each patient with the first matching rule in `labels`."""
    extract = Extract(spark, data_dir)
    rule_results = evaluate_rules(
        extract.patients,
        rules,
        now,
        entries=extract.clinical_entries,
        observations=extract.observations,
        states=extract.pathway_states,
    )
    return with_label(rule_results, labels, "general")


def select_population(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXTRACT_TIME,
    status: str = "alive",
    min_providers: int = 1,
) -> DataFrame:
    """Filter patients by vital status and minimum number of distinct providers."""
    extract = Extract(spark, data_dir)
    return records.select_patients(
        extract.patients, extract.encounters, now, status, min_providers
    )


def latest_reading_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest glucose result as of the start of each encounter."""
    extract = Extract(spark, data_dir)
    visits = extract.encounters.select("encounter_id", "patient_id", "start_ts")
    return point_in_time.with_reading_at_start(
        visits, extract.observations, GLUCOSE
    ).selectExpr(
        "encounter_id",
        "code",
        "observed_at",
        "value_num",
        f"(value_num >= {RAISED_GLUCOSE}) IS TRUE AS raised",
    )


def untreated_condition_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with an active target condition but no active treatment, flagging contraindicating allergies."""
    extract = Extract(spark, data_dir)
    visits = point_in_time.with_active_flags(
        extract.encounters.select("encounter_id", "patient_id", "start_ts"),
        extract.clinical_entries,
        ill={"condition": TARGET_CONDITIONS},
        treated=TREATMENTS,
        allergic=CONTRAINDICATIONS,
    )
    return visits.where("ill AND NOT treated").drop("ill", "treated")


def link_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link procedures and medications to recorded conditions by reason code."""
    entries = Extract(spark, data_dir).clinical_entries
    treatments = entries.where(
        "kind IN ('procedure', 'medication') AND reason_code IS NOT NULL"
    )
    linked_treatments = point_in_time.with_reason_links(
        treatments.select("entry_id", "reason_code", "patient_id", "start_ts"), entries
    )
    return linked_treatments.drop("patient_id", "start_ts")


def problem_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pre-existing allergies, conditions, medications and procedures for each encounter."""
    extract = Extract(spark, data_dir)
    return point_in_time.problem_lists(extract.encounters, extract.clinical_entries)


def patient_timeline(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Merge each patient's encounters, entries and observations into one timeline, newest first."""
    extract = Extract(spark, data_dir)
    return records.build_timeline(
        extract.encounters,
        extract.clinical_entries,
        extract.identified_observations(),
        now,
    )


def record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's encounters, providers, observations and clinical entries."""
    extract = Extract(spark, data_dir)
    return records.count_patient_records(
        extract.patients,
        extract.encounters,
        extract.observations,
        extract.clinical_entries,
    )


def wellness_gaps(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Flag patients who are overdue for a wellness visit, based on age and chronic medication."""
    extract = Extract(spark, data_dir)
    return prevention.find_wellness_gaps(
        extract.patients, extract.encounters, extract.clinical_entries, now
    )


def immunizations_due(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """List the vaccine doses that are due for each patient, given the schedule and past doses."""
    extract = Extract(spark, data_dir)
    return prevention.find_due_doses(
        extract.patients, extract.clinical_entries, extract.concepts, now
    )
