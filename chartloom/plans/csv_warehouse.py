"""Load sharded CSV runs into typed, partitioned warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from chartloom.functions.clinical import ENTRY_KINDS, IS_LAB
from chartloom.functions.sql import cols
from chartloom.operators.joins import union_all
from chartloom.sources.concurrency import run_concurrently
from chartloom.sources.extract import SCHEMAS
from chartloom.sources.layout import DEFAULT_GRAIN, partition_by_date
from chartloom.sources.quoted_csv import read_split_csv
from chartloom.sources.store import TableStore, open_store

# A null marker that never occurs in the data distinguishes a quoted empty string from an empty field, which is null.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": "\x00",
}


@dataclass(frozen=True)
class _ValidationResult:
    """One table's CSV rows, split into valid and rejected rows by schema validation."""

    rows: DataFrame
    rejects: DataFrame


# The non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "patients": ("patient_id", "birth_date"),
    "encounters": ("encounter_id", "patient_id", "start_ts", "code"),
    "observations": ("patient_id", "observed_at", "code"),
    "clinical_entries": ("entry_id", "kind", "patient_id", "start_ts", "code"),
}


def csv_schema(table: str) -> StructType:
    """Return the table's schema without array columns, which CSV does not support."""
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if not isinstance(field.dataType, ArrayType)
        ]
    )


def _scan(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    line_end: str,
    multi_line: bool,
) -> DataFrame:
    df = spark.read.csv(
        pattern,
        StructType(schema.fields.copy()).add("unparsed", "string"),
        columnNameOfCorruptRecord="unparsed",
        lineSep=line_end,
        multiLine=multi_line,
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
    )
    return df.selectExpr("*", "_metadata.file_path AS file_path")


def _read_runs(
    spark: SparkSession, pattern: str, table: str, read: Callable[..., DataFrame]
) -> _ValidationResult:
    schema = csv_schema(table)
    parsed = open_store(spark, None, "csv").replace(
        table, read(spark, pattern.replace("{table}", table), schema)
    )
    is_valid = " AND ".join(
        [
            "unparsed IS NULL",
            *(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS[table]),
        ]
    )
    rejects = parsed.where(f"NOT ({is_valid})").select(
        *cols(
            table_name=f"'{table}'",
            file_path="file_path",
            reason="IF(unparsed IS NULL, 'required value missing', 'does not fit the schema')",
            content=f"coalesce(unparsed, to_csv(struct({', '.join(schema.names)})))",
        )
    )
    return _ValidationResult(parsed.where(is_valid).select(schema.names), rejects)


def load_runs(
    store: TableStore,
    pattern: str,
    line_end: str = "\n",
    grain: str = DEFAULT_GRAIN,
    multi_line: bool = True,
    split_files: bool = False,
) -> None:
    """Overwrite the warehouse with the data from all runs. Invalid rows are written to `quarantine`.

    `pattern` is a glob matching a table's files or folders in all runs, with a `{table}` placeholder for its name.
    With `multi_line`, values may contain line breaks and each file is read by a single task, unless `split_files`
    is set to split large files across tasks at the cost of a second scan and a shuffle. Without `multi_line`,
    files are always splittable.
    """
    if multi_line and split_files:
        read = partial(
            read_split_csv, line_end=line_end, nullValue=_CSV_OPTIONS["nullValue"]
        )
    else:
        read = partial(_scan, line_end=line_end, multi_line=multi_line)
    read_tasks = [
        partial(_read_runs, store.spark, pattern, table, read)
        for table in REQUIRED_COLUMNS
    ]
    results = patients, encounters, observations, entries = run_concurrently(
        store.spark, read_tasks
    )
    cluster_cols = ["patient_id", "code"]
    with store.commit() as commit:
        commit.replace(
            "patients",
            patients.rows.hint("rebalance", "patient_id").sortWithinPartitions(
                "patient_id"
            ),
        )
        commit.replace(
            "encounters",
            partition_by_date(encounters.rows, "start_ts", grain, cluster_cols),
        )
        for name, df in (
            ("observations", observations.rows),
            ("observations_lab", observations.rows.where(IS_LAB)),
        ):
            commit.replace(
                name, partition_by_date(df, "observed_at", grain, cluster_cols)
            )
        commit.replace(
            "entries",
            partition_by_date(entries.rows, "start_ts", grain, ["kind", *cluster_cols]),
        )
        commit.replace(
            "quarantine",
            union_all([result.rejects for result in results]).hint("rebalance"),
        )


def read_warehouse_table(store: TableStore, name: str) -> DataFrame:
    """Read a loaded table by name.

    An entry kind, such as `condition`, is filtered from `entries`, which is clustered by kind in each date partition.
    """
    return (
        store.read(name)
        if store.has(name)
        else _filter_by_kind(store.read("entries"), name)
    )


def register_tables(store: TableStore, prefix: str = "warehouse_") -> None:
    """Register the tables as temporary views, such as `warehouse_patients` and `warehouse_condition`."""
    tables = {name: store.read(name) for name in store.names()}
    tables |= {kind: _filter_by_kind(tables["entries"], kind) for kind in ENTRY_KINDS}
    for name, table in tables.items():
        table.createOrReplaceTempView(prefix + name)


def _filter_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    return entries.where(entries.kind == kind).drop("kind")


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute control totals per table and year, to reconcile a load with its source."""

    def read_measures(
        table: str, label: str, time: str, text: str = "description", cost: str = "NULL"
    ) -> DataFrame:
        return store.read(table).select(
            "patient_id",
            *cols(table_name=label, year=f"year({time})", text=text, cost=cost),
        )

    measures = union_all(
        [
            read_measures("patients", "'patients'", "birth_date", text="street"),
            read_measures("encounters", "'encounters'", "start_ts", cost="base_cost"),
            read_measures("observations", "'observations'", "observed_at"),
            read_measures("observations_lab", "'observations_lab'", "observed_at"),
            read_measures("entries", "kind", "start_ts", cost="base_cost"),
        ]
    )
    return measures.groupBy("table_name", "year").agg(
        *cols(
            row_count="count(*)",
            patients="count(DISTINCT patient_id)",
            cost="cast(coalesce(sum(cost), 0) AS decimal(28, 2))",
            text_chars="coalesce(sum(length(text)), 0)",
        )
    )
