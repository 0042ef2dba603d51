"""Readers for the input tables of a clinical extract, stored as one Parquet file or directory per table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.functions.sql import cols
from chartloom.operators.newest import LOCATOR_COLUMNS
from chartloom.session import configure
from chartloom.sources.concurrency import has_few_splits, spread
from chartloom.sources.store import TableStore

# Default "now" for jobs, fixed so that reruns are deterministic.
EXTRACT_TIME = datetime(2026, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "bundle_files": "file_path string, run_id string, file_name string, file_text string",
    "ndjson_lines": "file_path string, line_no int, run_id string, line_bytes binary",
    "bus_messages": "message_id bigint, topic string, received_at timestamp, body string",
    "patients": """
        patient_id string, birth_date date, death_date date, first_name string, last_name string,
        gender string, race string, marital string, street string, city string, province string,
        county string, lat double, lon double, income bigint, education double, occupation double,
        flags array<string>,
        plans array<struct<start_ts timestamp, payer_id string, secondary_payer_id string>>,
        site_records array<struct<site string, record_id string, first_name string, last_name string,
                                  dob_year string, dob_month string, dob_day string, city string>>""",
    "encounters": """
        encounter_id string, patient_id string, start_ts timestamp, stop_ts timestamp,
        organization_id string, clinician_id string, encounter_class string, code string,
        description string, reason_code string, base_cost decimal(18,2)""",
    "observations": """
        patient_id string, observed_at timestamp, encounter_id string, category string, code string,
        description string, value_num double, value_text string, units string""",
    "clinical_entries": """
        entry_id bigint, kind string, patient_id string, encounter_id string, start_ts timestamp,
        stop_ts timestamp, code string, description string, reason_code string,
        base_cost decimal(18,2), refills int, supply_days int""",
    "pathway_states": """
        patient_id string, pathway string, seq int, state_name string, state_type string,
        entered_at timestamp, exited_at timestamp, code string, severity int, resolved boolean""",
    "concepts": """
        code string, kind string, display string, parent_code string,
        price struct<low double, usual double, high double>, disability_weight double,
        due_months array<int>, first_available int,
        ref_ranges array<struct<range_version int, gender string, age_low int, age_high int,
                                valid_from timestamp, valid_to timestamp, low double, high double>>,
        growth_chart array<struct<gender string, age_months int, length_cm double,
                                  l double, m double, s double>>,
        state_names array<string>""",
    "organizations": """
        organization_id string, org_name string, restricted_to string, city string, province string,
        lat double, lon double, quality int, services array<string>""",
    "payers": """
        payer_id string, payer_name string, programme string, services array<string>,
        deductible decimal(18,2), coinsurance decimal(3,2), copay decimal(18,2),
        monthly_premium decimal(18,2), adjustment_rate decimal(3,2)""",
    "places": """
        place_id bigint, city string, province string, county string, postal_code string, lat double,
        lon double, population bigint, cost_factor double, poverty_rate double,
        case_reports array<struct<report_date date, per_million double>>,
        dose_reports array<struct<report_date date, age_band string, doses_to_date bigint, pct double>>""",
}

# Tables of raw JSON, whose files are small relative to their parsing cost.
_JSON_TABLES = ("bundle_files", "ndjson_lines", "bus_messages")

# When shuffles are cheap, e.g. on a single machine, shuffling lines is faster than rescanning them.
SHUFFLE_LINES_SETTING = "spark.chartloom.shuffleLines"


class Extract:
    """Exposes the tables in a directory as attributes: `Extract(spark, path).patients`.

    Schemas are explicit, so opening a table does not trigger a Spark job. The path may also be the `out` of a job
    that publishes record tables, such as `staging_to_features`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = str(path).rstrip("/")
        self._published = TableStore(spark, self.folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"an extract has no table {name!r}")
        return spread(self._scan(name)) if name in _JSON_TABLES else self._scan(name)

    def located_lines(self) -> DataFrame:
        """Return `ndjson_lines`, adding `LOCATOR_COLUMNS` unless shuffling is enabled or forced by too few splits."""
        lines_df = self._scan("ndjson_lines")
        if self.spark.conf.get(
            SHUFFLE_LINES_SETTING, "false"
        ) == "true" or has_few_splits(lines_df):
            return spread(lines_df)
        return lines_df.select("*", *cols(**LOCATOR_COLUMNS))

    def identified_observations(self) -> DataFrame:
        """Return `observations` with an `observation_id` from the file path and row index to distinguish duplicates."""
        id_expr = "concat(lower(hex(xxhash64(_metadata.file_path))), '-', _metadata.row_index)"
        return self.observations.selectExpr("*", f"{id_expr} AS observation_id")

    def bus_stream(self) -> DataFrame:
        return self.stream("bus_messages")

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream. Any backlog is processed in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # A glob lets the path match either a single file or a directory that is still receiving files.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def _scan(self, name: str) -> DataFrame:
        if self._published.has(name):
            return self._published.read(name).select(
                StructType.fromDDL(SCHEMAS[name]).names
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
