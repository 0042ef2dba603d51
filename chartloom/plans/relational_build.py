"""Build the full set of relational tables from staged resources."""

from functools import partial

from pyspark.sql import DataFrame

from chartloom.flatten.tables import FLAT_TABLES, FlatTableSpec
from chartloom.functions.sql import cols, literal
from chartloom.ingest.resources import materialize_latest_by_type
from chartloom.operators.joins import union_all
from chartloom.sources.concurrency import run_concurrently
from chartloom.sources.layout import DEFAULT_GRAIN, partition_by_date
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Output, TableStore

FLATTENED_TYPES = sorted(
    {resource_type for spec in FLAT_TABLES.values() for resource_type in spec.types}
)


def build_tables(
    store: TableStore, versions: DataFrame, grain: str = DEFAULT_GRAIN
) -> None:
    """Rebuild all flat tables in one commit from the output of `parse_resource_versions`.

    Tables with a `dated_by` column are partitioned by date at the given `grain`.
    """
    latest_by_type = materialize_latest_by_type(versions, FLATTENED_TYPES)

    def build_output(spec: FlatTableSpec) -> Output | DataFrame:
        df = spec.build(latest_by_type)
        return (
            partition_by_date(materialize(df), spec.dated_by, grain, ["patient_id"])
            if spec.dated_by
            else df
        )

    outputs = run_concurrently(
        store.spark, [partial(build_output, spec) for spec in FLAT_TABLES.values()]
    )
    with store.commit() as commit:
        for name, output in zip(FLAT_TABLES, outputs):
            commit.replace(name, output)


def build_integrity_report(store: TableStore) -> DataFrame:
    """Count each table's rows, distinct patients and orphan rows (those with no match in the patients table)."""
    per_patient = (
        union_all(
            [
                store.read(name).selectExpr(f"'{name}' AS table_name", "patient_id")
                for name in FLAT_TABLES
            ]
        )
        .groupBy("table_name", "patient_id")
        .count()
        .join(
            store.read("patients").selectExpr("patient_id", "true AS known"),
            "patient_id",
            "left",
        )
    )
    zero_counts = store.spark.sql(
        f"SELECT explode({literal(list(FLAT_TABLES))}) AS table_name, 0L AS count"
    )
    return (
        union_all([per_patient, zero_counts])
        .groupBy("table_name")
        .agg(
            *cols(
                row_count="sum(count)",
                patients="count(patient_id)",
                orphan_rows="sum(IF(known, 0, count))",
            )
        )
    )
