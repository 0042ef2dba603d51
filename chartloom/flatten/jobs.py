"""Jobs that each flatten staged resources into one relational table."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.flatten.tables import ACTIVITY_TABLES, FLAT_TABLES
from chartloom.ingest.resources import get_latest_resources
from chartloom.sources.extract import Extract
from chartloom.sources.scratch import materialize


def _flatten(
    table_name: str, spark: SparkSession, data_dir: str, **options: bool
) -> DataFrame:
    """Build a table from the latest resources, materializing them once if the table has multiple inputs."""
    spec = (FLAT_TABLES | ACTIVITY_TABLES)[table_name]
    latest_df = get_latest_resources(
        Extract(spark, data_dir).located_lines(), spec.types
    ).drop("resource_json")
    return spec.of_resources(
        materialize(latest_df) if len(spec.inputs) > 1 else latest_df, **options
    )


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each Patient into one wide row."""
    return _flatten("patients", spark, data_dir)


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each Encounter into the encounters table."""
    return _flatten("encounters", spark, data_dir)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each Observation into one row per value, exploding panels into components."""
    return _flatten("observations", spark, data_dir)


def flatten_interval_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each condition, procedure and care plan into a coded interval with its reason."""
    return _flatten("interval_entries", spark, data_dir)


def flatten_point_entries(
    spark: SparkSession, data_dir: str, read_extensions: bool = False
) -> DataFrame:
    """Flatten the latest version of each immunization, device and supply delivery into a coded row."""
    return _flatten("point_entries", spark, data_dir, read_extensions=read_extensions)


def flatten_allergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each allergy, with its two most severe reactions as columns."""
    return _flatten("allergies", spark, data_dir)


def flatten_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each medication request, resolving its drug and reason references."""
    return _flatten("medications", spark, data_dir)


def flatten_imaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each imaging study into one row per image."""
    return _flatten("imaging", spark, data_dir)


def flatten_claim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each claim into one row per item."""
    return _flatten("claim_items", spark, data_dir)


def flatten_lab_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each lab report into one row per result."""
    return _flatten("lab_panels", spark, data_dir)


def flatten_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest version of each clinical note into decoded text for search and text analysis."""
    return _flatten("notes", spark, data_dir)
