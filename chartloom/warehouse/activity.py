"""A star schema of care activity: orders, medication administrations and vital signs."""

from pyspark.sql import DataFrame

from chartloom.flatten.tables import ACTIVITY_TABLES, FLAT_TABLES
from chartloom.functions.clinical import DIASTOLIC, OXYGEN_SATURATION, PULSE, SYSTOLIC
from chartloom.functions.documents import may_contain_strings
from chartloom.functions.sql import cols, literal, is_in
from chartloom.operators.joins import nullable_lookup_join, union_all
from chartloom.sources.layout import DEFAULT_GRAIN, partition_by_date
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore

VITAL_SIGNS = (PULSE, SYSTOLIC, DIASTOLIC, OXYGEN_SATURATION)
ACTIVITY_TYPES = (
    "ServiceRequest",
    "MedicationAdministration",
    "Medication",
    "Observation",
    "Encounter",
)
FACT_NAMES = ("fact_orders", "fact_med_admin", "fact_vitals")

_FACT_COLUMNS = (
    "resource_id",
    "component_no",
    "patient_id",
    "encounter_id",
    "occurred_at",
    "fact_date",
    "code",
    "value_num",
)
_ENCOUNTER_COLUMNS = ("encounter_class", "clinician_id", "organization_id")


def publish_activity(
    commit: Commit,
    latest_lines: DataFrame,
    organizations: DataFrame,
    grain: str = DEFAULT_GRAIN,
) -> None:
    """Rebuild the fact tables and their date, provider and facility dimensions from `get_latest_lines` output.

    Facts without a timestamp go to the null partition, and facts with an unmatched encounter have no provider.
    """
    candidate_vitals = FLAT_TABLES["observations"].build(
        latest_lines.where(may_contain_strings("line_bytes", VITAL_SIGNS))
    )
    vitals = candidate_vitals.where(is_in("code", VITAL_SIGNS)).withColumnsRenamed(
        {"observation_id": "resource_id", "observed_at": "occurred_at"}
    )
    orders, administrations = (
        ACTIVITY_TABLES[name]
        .build(latest_lines)
        .selectExpr("*", "0 AS component_no", "double(NULL) AS value_num")
        for name in ("orders", "administrations")
    )
    tagged_facts = union_all(
        [
            df.selectExpr("*", "date(occurred_at) AS fact_date").selectExpr(
                *_FACT_COLUMNS, f"{literal(name)} AS fact_name"
            )
            for name, df in zip(FACT_NAMES, (orders, administrations, vitals))
        ]
    )
    encounters = (
        FLAT_TABLES["encounters"]
        .build(latest_lines)
        .select("encounter_id", *_ENCOUNTER_COLUMNS)
    )
    facts = materialize(
        nullable_lookup_join(tagged_facts, encounters, "encounter_id", "resource_id")
    )
    for name in FACT_NAMES:
        fact_table = facts.where(facts.fact_name == name).drop("fact_name")
        commit.replace(
            name,
            partition_by_date(fact_table, "fact_date", grain, ["patient_id", "code"]),
        )

    def select_distinct_keys(key: str) -> DataFrame:
        return facts.select(key).dropna().distinct()

    date_parts = {
        part: f"{part}(fact_date)" for part in ("year", "quarter", "month", "day")
    }
    commit.replace(
        "dim_date",
        select_distinct_keys("fact_date").select(
            "*", *cols(**date_parts, iso_weekday="weekday(fact_date) + 1")
        ),
    )
    commit.replace("dim_provider", select_distinct_keys("clinician_id"))
    facilities = organizations.select("organization_id", "org_name", "city", "province")
    commit.replace(
        "dim_facility",
        select_distinct_keys("organization_id").join(
            facilities, "organization_id", "left"
        ),
    )


def read_activity(store: TableStore) -> DataFrame:
    """Read the union of all fact tables, adding each row's fact table name and facility name."""
    facts = union_all(
        [
            store.read(name).selectExpr(f"{literal(name)} AS fact_name", "*")
            for name in FACT_NAMES
        ]
    )
    enriched = nullable_lookup_join(
        facts, store.read("dim_facility"), "organization_id", "resource_id"
    )
    return enriched.select("fact_name", *_FACT_COLUMNS, *_ENCOUNTER_COLUMNS, "org_name")
