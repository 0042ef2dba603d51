"""Billing jobs. Each reads the raw records; `publish_record_set` runs billing once for all outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.billing import (
    claims,
    coverage,
    enrolment,
    pricing,
    provider_files,
    renewal,
    statements,
    summaries,
)
from chartloom.operators.joins import broadcast_if_few, lookup_join
from chartloom.population.burden import compute_disease_burden
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.layout import csv_files
from chartloom.sources.scratch import materialize
from chartloom.sources.store import open_store


def _build_coverage_periods(extract: Extract) -> DataFrame:
    return coverage.coverage_periods(extract.patients, extract.payers)


def _build_claim_lines(extract: Extract, periods: DataFrame) -> DataFrame:
    return claims.claim_lines(extract.encounters, extract.clinical_entries, periods)


def _build_adjudicated_lines(extract: Extract, periods: DataFrame) -> DataFrame:
    return claims.adjudicate(_build_claim_lines(extract, periods), extract.payers)


def _build_payer_extract_lines(extract: Extract) -> DataFrame:
    adjudicated = _build_adjudicated_lines(extract, _build_coverage_periods(extract))
    return statements.build_payer_extract(
        extract.encounters, extract.clinical_entries, adjudicated
    )


def coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each patient's enrolments into coverage periods with membership and ownership."""
    return _build_coverage_periods(Extract(spark, data_dir))


def claim_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build claim lines from encounters and billable entries, each with its effective coverage."""
    extract = Extract(spark, data_dir)
    return _build_claim_lines(extract, _build_coverage_periods(extract)).drop(
        "entry_id", "member_no"
    )


def adjudicate_claim_lines(
    spark: SparkSession, data_dir: str, adjustment_seed: int | None = None
) -> DataFrame:
    """Split every claim line's cost between patient and payers."""
    extract = Extract(spark, data_dir)
    adjudicated = claims.adjudicate(
        _build_claim_lines(extract, _build_coverage_periods(extract)),
        extract.payers,
        adjustment_seed,
    )
    return adjudicated.select("claim_id", "line_no", "covered", "cost", *claims.SHARES)


def claim_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run billing and overwrite the coverage period, claim line and claim total tables in a single commit."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "billing")
    with store.commit() as commit:
        commit.replace("coverage_periods", _build_coverage_periods(extract))
        commit.replace(
            "claim_lines",
            _build_adjudicated_lines(extract, commit.written("coverage_periods")),
        )
        commit.replace(
            "claim_totals", claims.claim_totals(commit.written("claim_lines"))
        )
    return store.read("claim_totals")


def claim_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every claim line's billing transactions, with a running balance."""
    extract = Extract(spark, data_dir)
    ledger = statements.ledger(
        _build_adjudicated_lines(extract, _build_coverage_periods(extract))
    )
    transactions = open_store(spark, out, "ledger").replace("transactions", ledger)
    return transactions.select(
        "claim_id", "line_no", "txn_no", "txn_type", "party", "amount", "outstanding"
    )


def claim_headers(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build each encounter claim's header: diagnoses, illness onset, department, status and balances."""
    extract = Extract(spark, data_dir)
    # Deductibles accumulate per patient, so adjudicate all claims of patients with an unsettled claim and no others.
    unsettled_patients = (
        extract.encounters.where(f"NOT {statements.is_settled(now)}")
        .select("patient_id")
        .distinct()
    )
    lines = lookup_join(
        _build_claim_lines(extract, _build_coverage_periods(extract)),
        broadcast_if_few(materialize(unsettled_patients)),
        ["patient_id"],
        "left_semi",
    )
    totals = claims.claim_totals(claims.adjudicate(lines, extract.payers))
    return statements.build_claim_headers(
        extract.encounters, extract.clinical_entries, extract.patients, totals, now
    )


def patient_spend(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Calculate each patient's total out-of-pocket costs, premiums and insurer payments."""
    extract = Extract(spark, data_dir)
    periods = materialize(_build_coverage_periods(extract))
    premiums = coverage.calculate_premiums(
        periods, extract.patients, extract.payers, now
    )
    return summaries.calculate_patient_spend(
        extract.patients, _build_adjudicated_lines(extract, periods), premiums
    )


def payer_summary(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Summarise each payer's covered and uncovered care, revenue, members and their quality of life."""
    extract = Extract(spark, data_dir)
    periods = materialize(_build_coverage_periods(extract))
    premiums = coverage.calculate_premiums(
        periods, extract.patients, extract.payers, now
    )
    burden = compute_disease_burden(
        extract.patients, extract.clinical_entries, extract.concepts, now
    )
    return summaries.build_payer_summary(
        extract.payers,
        _build_adjudicated_lines(extract, periods),
        periods,
        premiums,
        burden,
    )


def payer_claim_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the denormalised claim-line extract for payers as CSV, and return its monetary columns."""
    extract = Extract(spark, data_dir)
    lines = open_store(spark, out, "payer-extract").replace(
        "claim_lines", csv_files(_build_payer_extract_lines(extract))
    )
    return lines.select(
        "entry_id",
        "encounter_id",
        "line_no",
        "line_cost",
        "claim_cost",
        "covered_cost",
        "patient_paid",
        "claim_type",
    )


def payer_provider_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the payer extract's organization, practitioner and claim-line files with consistent provider numbers."""
    extract = Extract(spark, data_dir)
    store = open_store(spark, out, "payer-extract")
    with store.commit() as commit:
        lines = _build_payer_extract_lines(extract)
        provider_files.write_provider_extract(
            commit, lines, extract.encounters, extract.organizations
        )
    return provider_files.read_provider_extract(store)


def payer_member_extract(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the member coverage CSV that accompanies the payer claim extract."""
    extract = Extract(spark, data_dir)
    members = materialize(
        statements.build_member_extract(
            _build_coverage_periods(extract), extract.patients, extract.payers, now
        )
    )
    open_store(spark, out, "payer-extract").replace("members", csv_files(members))
    return members


def medication_costs(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Calculate the dispense count and total cost of each prescription."""
    return pricing.calculate_medication_costs(
        Extract(spark, data_dir).clinical_entries, now
    )


def price_entries(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Price every encounter and entry from the price list, adjusted for the patient's region."""
    extract = Extract(spark, data_dir)
    items = pricing.build_care_items(extract.encounters, extract.clinical_entries)
    return pricing.price_items(
        items, extract.patients, extract.concepts, extract.places, seed
    )


def unpriced_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the billable codes in use that have no price."""
    extract = Extract(spark, data_dir)
    return pricing.find_unpriced_codes(
        pricing.build_care_items(extract.encounters, extract.clinical_entries),
        extract.concepts,
    )


def payer_eligibility(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Determine which public insurance programme each living patient qualifies for."""
    extract = Extract(spark, data_dir)
    return enrolment.determine_programme_eligibility(
        extract.patients, extract.payers, now
    )


def best_rate_payer(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Select the affordable private payer with the lowest expected yearly cost for each living patient."""
    extract = Extract(spark, data_dir)
    return enrolment.choose_plans(
        extract.patients, extract.encounters, extract.payers, now
    )


def random_payer(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME, seed: int = 0
) -> DataFrame:
    """Select an affordable private payer uniformly at random for each living patient."""
    extract = Extract(spark, data_dir)
    return enrolment.choose_plans(
        extract.patients, extract.encounters, extract.payers, now, seed
    )


def renew_coverage(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = EXTRACT_TIME,
    service_areas: str | None = None,
    choose_at_random: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Assign each living patient's next plan. `service_areas` is the path to a Parquet table of payer_id, province."""
    areas = spark.read.parquet(service_areas) if service_areas else None
    config = renewal.PlanSelectionConfig(choose_at_random, seed=seed)
    return renewal.publish_renewals(
        open_store(spark, out, "renewals"), Extract(spark, data_dir), areas, now, config
    )
