"""Jobs that validate, convert and stage FHIR files."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.documents import remove_line_breaks
from chartloom.ingest import (
    bundles,
    checks,
    cities,
    patients,
    raw_files,
    resources,
    staging,
)
from chartloom.session import configure
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.layout import text_lines
from chartloom.sources.store import Output, TableStore, open_store

log = logging.getLogger(__name__)


def bundles_to_ndjson(
    spark: SparkSession,
    bundles_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    city_shares: Mapping[str, int] = cities.CITY_SHARES,
) -> DataFrame:
    """Convert the bundle files in each run folder to NDJSON, and return a summary row per output line."""
    store = open_store(configure(spark), out, "ndjson")
    runs = bundles.convert_new_runs(
        store, bundles_dir, now, bundles.Locale(city_shares)
    )
    return bundles.describe_lines(bundles.read_converted_lines(store, runs))


def stage_ndjson_files(
    spark: SparkSession, landing_dir: str, out: str | None = None
) -> DataFrame:
    """Append newly landed NDJSON files to raw staging, and return line counts for all loaded files."""
    store = open_store(configure(spark), out, "staging")
    staging.stage_landed_files(store, landing_dir)
    return staging.build_staging_report(store)


def materialize_patients(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Rebuild the patients table from the latest staged version of each patient."""
    patients_df = patients.newest_patients(Extract(spark, data_dir).ndjson_lines, now)
    return open_store(spark, out, "patients").replace("patients", patients_df)


def upsert_patients_by_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert each run's patients into a persistent table. Later runs take precedence even if their data is older."""
    patients_df = patients.upsert_runs(
        open_store(spark, out, "patients"), Extract(spark, data_dir).ndjson_lines, now
    )
    return patients_df.select(
        "patient_id",
        "run_id",
        "gender",
        "birth_date",
        "family_name",
        "city",
        "generated_ts",
        "ingestion_ts",
    )


def latest_patients(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    count: int = 5,
) -> DataFrame:
    """Update the patients table and return the most recently ingested patients, to verify the load."""
    return patients.most_recently_ingested(
        upsert_patients_by_run(spark, data_dir, out, now), count
    )


def validate_ndjson_files(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate every NDJSON line and save the first errors per file. If `strict`, an invalid file fails the job."""
    validation = checks.validate_ndjson(Extract(spark, data_dir).ndjson_lines)
    store = open_store(spark, out, "ndjson-check")
    store.replace("errors", validation.errors)
    _report_errors(store, strict)
    return validation.files


def extract_landed_files(
    spark: SparkSession, landing_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate a folder's files and extract their resources as NDJSON. If `strict`, fail on errors after committing."""
    store = open_store(configure(spark), out, "extraction")
    with store.commit() as commit:
        raw_files.extract_folder(commit, landing_dir)
    _report_errors(store, strict)
    return raw_files.build_extraction_report(store)


def _report_errors(store: TableStore, strict: bool) -> None:
    if not store.read("errors").isEmpty():
        message = (
            f"some files have invalid lines; see the table 'errors' in {store.path}"
        )
        if strict:
            raise ValueError(message)
        log.warning(message)


def extract_mixed_resources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite files that mix bundles, resources and invalid records as plain NDJSON, partitioned by resource type."""
    lines = Extract(spark, data_dir).ndjson_lines.drop("run_id")
    with open_store(spark, out, "resources").commit() as commit:
        commit.replace("extracted", resources.extract_resources(lines))
        extracted = commit.written("extracted")
        output_df = extracted.selectExpr(
            "resource", f"{resources.to_type_folder('resource_type')} AS resource_type"
        )
        commit.replace(
            "resources",
            text_lines(output_df, remove_line_breaks("resource"), ["resource_type"]),
        )
    return extracted


def bundle_load_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dry-run the upload of each run's bundles, and save a JSON summary per run."""
    report = Output(
        checks.build_load_report(Extract(spark, data_dir).bundle_files),
        ["run_id"],
        "json",
    )
    summaries = open_store(spark, out, "load-report").replace("summaries", report)
    return summaries.selectExpr(
        "* EXCEPT (errors)", "array_join(errors.file_name, '|') AS first_errors"
    )


def assign_city_quotas(
    spark: SparkSession,
    data_dir: str,
    city_shares: Mapping[str, int] = cities.CITY_SHARES,
) -> DataFrame:
    """Assign each run's patient bundles to cities in contiguous blocks sized by quota."""
    return cities.assign_quotas(Extract(spark, data_dir).bundle_files, city_shares)
