"""Jobs that transform the relational health records into analytics tables, views and exports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.sql import literal
from chartloom.ingest.resources import materialize_latest_by_type, parse_staged_versions
from chartloom.operators.joins import union_all
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.layout import DEFAULT_GRAIN, partition_by_date
from chartloom.sources.scratch import materialize, new_scratch_path
from chartloom.sources.store import open_store
from chartloom.warehouse import activity, csv_export, retention, star_schema, views


def export_csv_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = ("supply",),
    append: bool = False,
) -> DataFrame:
    """Export the health records as unquoted CSV, one directory per table, and return the written lines."""
    extract = Extract(spark, data_dir)
    path = out or new_scratch_path(spark, "csv-export")
    tables = (
        extract.patients,
        extract.encounters,
        extract.observations,
        extract.clinical_entries,
    )
    csv_export.write_csv_tables(
        *tables, path, csv_export.TableChoice(include, exclude), append
    )
    return csv_export.read_csv_lines(spark, path)


def care_setting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the emergency and primary care views, and return the encounters in each view."""
    output_columns = (
        "encounter_id",
        "patient_id",
        "start_ts",
        "encounter_class",
        "description",
    )
    care_views = views.register_care_settings(Extract(spark, data_dir).encounters)
    return union_all(
        [
            view.selectExpr(f"'{name}' AS view_name", *output_columns)
            for name, view in care_views.items()
        ]
    )


def patient_dimension(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the patient dimension without natural keys, and return the crosswalk from patient IDs to its rows."""
    patients = Extract(spark, data_dir).patients
    dimension = open_store(spark, out, "dimension").replace(
        "dim_patient", views.patient_dimension(patients)
    )
    crosswalk = patients.selectExpr("patient_id", views.PATIENT_KEY).join(
        dimension, "patient_sk"
    )
    return crosswalk.select(
        "patient_id", "patient_sk", "gender", "birth_date", "city", "province"
    )


def encounter_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its encounter and patient."""
    extract = Extract(spark, data_dir)
    return views.encounter_detail(
        extract.patients, extract.encounters, extract.observations
    )


def ed_features_7d(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Build the feature table for emergency visits: recent labs, recent procedures and demographics."""
    extract = Extract(spark, data_dir)
    visits = materialize(views.emergency_starts(extract.encounters))
    features = views.emergency_features(
        visits, extract.observations, extract.clinical_entries, extract.patients
    )
    output = partition_by_date(features, "ed_start", grain, ["patient_id"])
    return (
        open_store(spark, out, "ed-features")
        .replace("ed_features", output)
        .select(features.columns)
    )


def care_activity_facts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    grain: str = DEFAULT_GRAIN,
) -> DataFrame:
    """Build fact and dimension tables for orders, medication administrations and vital signs from staged FHIR."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "activity")
    latest_resources = materialize_latest_by_type(
        parse_staged_versions(extract.ndjson_lines), activity.ACTIVITY_TYPES
    )
    with store.commit() as commit:
        activity.publish_activity(
            commit, latest_resources, extract.organizations, grain
        )
    return activity.read_activity(store)


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    backfill_until: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Backfill a star schema with the clinical entries before `backfill_until`, then load the rest incrementally."""
    entries = Extract(spark, data_dir).clinical_entries
    store = open_store(spark, out, "star-schema")
    for load_no, comparison in enumerate(("<", ">="), 1):
        star_schema.load_entries(
            store,
            entries.where(f"start_ts {comparison} {literal(backfill_until)}"),
            load_no,
        )
    facts = store.read("fact_entry").join(store.read("dim_concept"), "concept_key")
    return facts.select(
        "entry_id", "load_no", "patient_key", "concept_key", "concept_name"
    )


def retain_recent_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    years: int = 10,
) -> DataFrame:
    """Apply the retention period to the health records, then write and return the retained rows."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "retained")
    retained = retention.recent_history(
        extract.encounters, extract.observations, extract.clinical_entries, now, years
    )
    with store.commit() as commit:
        for name, df in retained.items():
            commit.replace(name, df)
    return union_all(
        [
            store.read("encounters").selectExpr("*", "'encounter' AS kind"),
            store.read("observations").selectExpr(
                "*", "'observation' AS kind", "observed_at AS start_ts"
            ),
            store.read("clinical_entries"),
        ]
    ).select(
        "kind", "entry_id", "encounter_id", "patient_id", "code", "start_ts", "stop_ts"
    )


def drop_after_death(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Remove encounters dated after the patient's death, except the death certification."""
    extract = Extract(spark, data_dir)
    valid_encounters = retention.before_death(extract.encounters, extract.patients, now)
    return valid_encounters.select(
        "encounter_id", "patient_id", "start_ts", "code", "death_date"
    )
