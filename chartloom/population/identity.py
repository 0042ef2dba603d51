"""Identity resolution for patient records held by other sites."""

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.operators.graphs import connected_components
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import Sum, running
from chartloom.sources.scratch import materialize

FIRST_LINK_ID = 100_000

_PLAUSIBLE_DATE = r"^(19|[2-9]\d)\d\d-\d\d?-\d\d?\z"


def build_golden_records(patients: DataFrame, places: DataFrame) -> DataFrame:
    """Select the first valid birth date and first known city for each patient with site records.

    Patients missing either value are `flagged` for manual review.
    """
    raw_date_expr = "concat(site.dob_year, '-', site.dob_month, '-', site.dob_day)"
    records = patients.selectExpr(
        "patient_id", "province", "posexplode(site_records) AS (listed, site)"
    ).select(
        "*",
        *cols(
            born=f"date(try_to_timestamp(regexp_extract({raw_date_expr}, {literal(_PLAUSIBLE_DATE)}, 0)))",
            city_key="lower(site.city)",
        ),
    )
    cities = places.selectExpr(
        "province", "lower(city) AS city_key", "true AS is_known"
    ).distinct()
    golden_records = (
        lookup_join(records, cities, ["province", "city_key"])
        .groupBy("patient_id")
        .agg(
            *cols(
                records="int(count(*))",
                birth_date="min_by(born, listed) FILTER (WHERE born IS NOT NULL)",
                city="min_by(site.city, listed) FILTER (WHERE is_known)",
            )
        )
    )
    return running(
        materialize(golden_records), [], ["patient_id"], earlier=Sum("1", before=True)
    ).selectExpr(
        "patient_id",
        f"{FIRST_LINK_ID} + earlier AS link_id",
        "records",
        "birth_date",
        "city",
        "birth_date IS NULL OR city IS NULL AS flagged",
    )


def assign_person_ids(patients: DataFrame) -> DataFrame:
    """Assign each patient a `person_id`: the minimum ID among patients transitively linked by shared records."""
    record_key = ["site", "record_id"]
    patient_records = (
        patients.selectExpr("patient_id", "inline(site_records)")
        .select("patient_id", *record_key)
        .dropna()
    )
    # Link all patients sharing a record to one representative to avoid generating every pair.
    shared_records = (
        patient_records.groupBy(record_key)
        .agg(*cols(first_holder="min(patient_id)", holders="count(*)"))
        .where("holders > 1")
    )
    components = connected_components(
        lookup_join(patient_records, shared_records, record_key, "inner").select(
            "patient_id", "first_holder"
        )
    )
    person_ids = patients.join(
        components.toDF("patient_id", "root"), "patient_id", "left"
    ).selectExpr("patient_id", "coalesce(root, patient_id) AS person_id")
    duplicate_counts = components.groupBy(*cols(person_id="root")).count()
    return lookup_join(person_ids, duplicate_counts, ["person_id"]).selectExpr(
        *person_ids.columns, "1 + coalesce(count, 0) AS registrations"
    )
