"""Pricing for encounters and clinical entries."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.numbers import (
    is_finite,
    triangular,
    truncate_to_cents,
    uniform,
)
from chartloom.functions.sql import cols, literal, is_in, recode
from chartloom.functions.times import DAY
from chartloom.operators.joins import lookup_join

# Fallback price for each billable kind, used when a code has no catalogue price.
DEFAULT_PRICES = {
    "encounter": 125.0,
    "procedure": 500.0,
    "medication": 255.0,
    "immunization": 136.0,
}

DEFAULT_SUPPLY_DAYS = 30


def build_care_items(encounters: DataFrame, entries: DataFrame) -> DataFrame:
    """Union encounters and entries into a common schema: kind, row_id, patient_id and code."""
    visits = encounters.selectExpr(
        "'encounter' AS kind", "encounter_id AS row_id", "patient_id", "code"
    )
    return visits.unionByName(
        entries.selectExpr("kind", "string(entry_id) AS row_id", "patient_id", "code")
    )


def price_items(
    items: DataFrame,
    patients: DataFrame,
    concepts: DataFrame,
    places: DataFrame,
    seed: int,
) -> DataFrame:
    """Sample each item's price from its code's triangular distribution, scaled for the patient's province."""
    cost_factors = places.groupBy("province").agg(
        *cols(regional_factor="max(cost_factor)")
    )
    patient_factors = lookup_join(
        patients.select("patient_id", "province"), cost_factors, ["province"], "inner"
    )
    has_valid_price = (
        f"{is_in('kind', DEFAULT_PRICES)} AND listed.usual BETWEEN listed.low AND listed.high"
        f" AND {is_finite('listed.high - listed.low')}"
    )
    price_range = {
        field: f"IF({has_valid_price}, listed.{field}, {recode('kind', DEFAULT_PRICES, 0.0)})"
        for field in ("low", "usual", "high")
    }
    sampled_price = triangular("draw", "low", "usual", "high")
    return (
        items.join(patient_factors, "patient_id", "left")
        .join(concepts.selectExpr("code", "price AS listed"), "code", "left")
        .select(
            "kind",
            "row_id",
            *cols(
                factor="coalesce(regional_factor, 1)",
                draw=uniform(seed, "kind", "row_id"),
                **price_range,
            ),
        )
        .select(
            "kind",
            "row_id",
            "factor",
            *cols(
                lowest="low * factor",
                highest="high * factor",
                price=truncate_to_cents(
                    f"try_cast({sampled_price} * factor AS decimal(38, 22))"
                ),
            ),
        )
    )


def find_unpriced_codes(items: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return the billable codes in use that have no price, flagging whether each exists in the catalogue."""
    return (
        items.where(is_in("kind", DEFAULT_PRICES))
        .groupBy("kind", "code")
        .agg(*cols(uses="count(*)"))
        .join(
            concepts.selectExpr("code", "price IS NOT NULL AS priced"), "code", "left"
        )
        .where("priced IS NOT TRUE")
        .selectExpr("kind", "code", "uses", "priced IS NOT NULL AS catalogued")
    )


def calculate_medication_costs(entries: DataFrame, now: datetime) -> DataFrame:
    """Calculate dispenses and total cost per prescription from refills, falling back to completed supply periods."""
    duration = (
        f"(unix_micros(coalesce(stop_ts, {literal(now)})) - unix_micros(start_ts))"
    )
    supply_periods = f"{duration} div {DAY} div IF(supply_days > 0, supply_days, {DEFAULT_SUPPLY_DAYS})"
    return entries.where("kind = 'medication'").select(
        "entry_id",
        *cols(
            dispenses=f"greatest(coalesce(refills, {supply_periods}), 1)",
            total_cost="cast(base_cost * dispenses AS decimal(28, 2))",
        ),
    )
