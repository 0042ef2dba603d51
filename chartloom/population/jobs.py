"""Population jobs for scoring, geographic matching and identity resolution."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.numbers import is_finite
from chartloom.functions.sql import cols
from chartloom.population import (
    burden,
    geography,
    growth,
    growth_errors,
    identity,
    profile,
    providers,
    public_health,
    quality_of_life,
    risk,
)
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.layout import csv_files
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Output, open_store


def nearest_provider(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = ("wellness", "emergency"),
) -> DataFrame:
    """Find the nearest eligible facility for each patient and service."""
    extract = Extract(spark, data_dir)
    return providers.find_nearest_providers(
        extract.patients, extract.organizations, services
    )


def best_provider(
    spark: SparkSession, data_dir: str, service: str = "emergency"
) -> DataFrame:
    """Find each patient's highest-rated facility within the smallest non-empty search radius."""
    extract = Extract(spark, data_dir)
    return providers.find_best_providers(
        extract.patients, extract.organizations, service
    )


def random_provider(
    spark: SparkSession, data_dir: str, service: str = "emergency", seed: int = 0
) -> DataFrame:
    """Sample one facility per patient within the smallest non-empty search radius."""
    extract = Extract(spark, data_dir)
    return providers.sample_providers(
        extract.patients, extract.organizations, service, seed
    )


def provider_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each organization's yearly utilization and revenue, with totals."""
    extract = Extract(spark, data_dir)
    return providers.compute_utilization(
        extract.encounters,
        extract.clinical_entries,
        extract.observations,
        extract.organizations,
    )


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each patient with their city's postal code and centre, and their county's poverty rate."""
    extract = Extract(spark, data_dir)
    return geography.with_location_and_poverty_rate(extract.patients, extract.places)


def assign_weighted_city(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign each patient a city in their province using population-weighted sampling."""
    extract = Extract(spark, data_dir)
    return geography.sample_places_by_population(extract.patients, extract.places, seed)


def population_profile(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME, by: str = "city"
) -> DataFrame:
    """Count living and deceased patients by city or another column, with a total row."""
    return profile.count_patients(Extract(spark, data_dir).patients, by, now)


def socioeconomic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each patient by income, education and occupation."""
    return profile.compute_socioeconomic_scores(Extract(spark, data_dir).patients)


def coronary_risk(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each living patient's ten-year coronary risk from age, sex, smoking and latest readings."""
    extract = Extract(spark, data_dir)
    return risk.coronary_risk(extract.patients, extract.observations, now)


def fibrillation_risk(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score the ten-year risk of atrial fibrillation for undiagnosed patients aged 45 or older."""
    extract = Extract(spark, data_dir)
    return risk.fibrillation_risk(extract.patients, extract.observations, now)


def stroke_risk(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each living adult's ten-year stroke risk from age, sex, blood pressure, smoking and four conditions."""
    extract = Extract(spark, data_dir)
    return risk.stroke_risk(extract.patients, extract.observations, now)


def growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute children's growth chart percentiles for height, weight, BMI and weight-for-length."""
    extract = Extract(spark, data_dir)
    return growth.compute_growth_percentiles(
        growth.build_growth_sessions(extract.patients, extract.observations),
        extract.concepts,
    )


def inject_growth_errors(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    rates: Mapping[str, float] = growth_errors.ERROR_RATES,
) -> DataFrame:
    """Inject labelled recording errors into children's height and weight readings to test data cleaning."""
    extract = Extract(spark, data_dir)
    return growth_errors.inject_errors(
        growth.build_growth_sessions(extract.patients, extract.observations),
        seed,
        rates,
    )


def disease_burden(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute every patient's disability-adjusted and quality-adjusted life years from their conditions."""
    extract = Extract(spark, data_dir)
    return burden.compute_disease_burden(
        extract.patients, extract.clinical_entries, extract.concepts, now
    )


def yearly_quality_of_life(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    years: int = 10,
    weights: str | None = None,
) -> DataFrame:
    """Score quality of life for each past year. `weights` is the path to a Parquet table (code, low, mode, high)."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "quality-of-life")
    if weights:
        weight_ranges = spark.read.parquet(weights)
    else:
        fixed_weight_cols = cols(
            **dict.fromkeys(("low", "mode", "high"), "disability_weight")
        )
        weight_ranges = extract.concepts.where(is_finite("disability_weight")).select(
            "code", *fixed_weight_cols
        )
    return quality_of_life.publish_scores(
        store, extract, weight_ranges, range(now.year - years, now.year)
    )


def exposure_rate_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a CSV lookup table of exposure probabilities from daily case counts and join it to encounters."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "exposure")
    bands = store.replace(
        "exposure_bands", csv_files(public_health.build_exposure_bands(extract.places))
    )
    return public_health.join_exposure_to_encounters(
        extract.encounters, extract.patients, extract.places, bands
    )


def daily_dose_shares(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Derive daily doses and shares from cumulative reports; write doses by age band and the latest coverage."""
    doses = materialize(public_health.daily_doses(Extract(spark, data_dir).places))
    doses_by_age_band = (
        doses.groupBy("place_id", "report_date").pivot("age_band").sum("doses")
    )
    with open_store(spark, out, "doses").commit() as commit:
        commit.replace(
            "daily_doses",
            csv_files(
                doses_by_age_band.sortWithinPartitions("place_id", "report_date")
            ),
        )
        commit.replace(
            "latest_pct",
            Output(
                doses.select("place_id", "age_band", "latest_pct").distinct(),
                format="json",
            ),
        )
    return doses


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical birth date and city from each patient's identity records at other sites."""
    extract = Extract(spark, data_dir)
    return identity.build_golden_records(extract.patients, extract.places)


def identity_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link registrations that belong to the same person, based on shared identity records."""
    return identity.assign_person_ids(Extract(spark, data_dir).patients)
