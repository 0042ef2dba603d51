"""Public programme eligibility and private plan selection."""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.clinical import has_flag, is_living
from chartloom.functions.numbers import uniform
from chartloom.functions.sql import cols, case_when, literal, record
from chartloom.functions.times import age_years
from chartloom.operators.joins import lookup_join
from chartloom.population.profile import POVERTY_INCOME

SENIOR_AGE = 65
LOW_INCOME_LIMIT = round(1.33 * POVERTY_INCOME)

# At or above this occupation level, the employer must offer insurance regardless of income.
EMPLOYER_MANDATE_LEVEL = 0.2

PLANS_PER_CHUNK = 64


def determine_programme_eligibility(
    patients: DataFrame, payers: DataFrame, now: datetime, aged_at: str | None = None
) -> DataFrame:
    """Return the public programme that each living patient qualifies for, if any, and its payer.

    Age is calculated as of the timestamp column `aged_at` if given, otherwise as of `now`.
    """
    age = age_years("birth_date", aged_at or literal(now))
    is_pregnant = f"(gender = 'F' AND {has_flag('pregnant')})"
    eligibility = patients.where(is_living(now)).select(
        "patient_id",
        *cols(
            senior=f"{age} >= {SENIOR_AGE} OR {has_flag('end_stage_renal_disease')}",
            low_income=f"({is_pregnant} OR {has_flag('blindness')} OR income <= {LOW_INCOME_LIMIT}) IS TRUE",
            programme=case_when(
                [
                    ("senior AND low_income", "'dual'"),
                    ("senior", "'senior'"),
                    ("low_income", "'low_income'"),
                ],
                "'private'",
            ),
        ),
    )
    public_payers = (
        payers.where("programme != 'private'")
        .groupBy("programme")
        .agg(*cols(payer_id="min(payer_id)"))
    )
    return lookup_join(eligibility, public_payers, ["programme"])


def choose_plans(
    patients: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    now: datetime,
    seed: int | None = None,
    plans_per_sheet: int = PLANS_PER_CHUNK,
) -> DataFrame:
    """Select each living patient's cheapest affordable private plan, based on their visits in the past year.

    If `seed` is given, select an affordable plan uniformly at random instead.
    """
    return (
        build_plan_quotes(
            patients, encounters, payers, now, seed, plans_per_sheet=plans_per_sheet
        )
        .groupBy("patient_id", "visits")
        .agg(*cols(best="min(array_min(quotes))"))
        .select("patient_id", "visits", "best.payer_id", "best.expected_cost")
    )


def build_plan_quotes(
    patients: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    now: datetime,
    seed: int | None = None,
    service_areas: DataFrame | None = None,
    plans_per_sheet: int = PLANS_PER_CHUNK,
) -> DataFrame:
    """Return living patients with their past year's `visits` and `quotes` for the private plans they can afford.

    `service_areas` maps each payer_id to the provinces it serves (`*` for all). If omitted, payers serve all provinces.
    Plans are hashed into chunks of about `plans_per_sheet`, with one output row per patient and chunk, so a typical
    small plan list causes no row fan-out. The best quote is the one that sorts first.
    """
    plans = payers.where("programme = 'private'").selectExpr(
        "payer_id", "copay", "deductible", "12 * monthly_premium AS premium"
    )
    in_area = "true"
    if service_areas is not None:
        plans = plans.join(
            service_areas.groupBy("payer_id").agg(
                *cols(provinces="collect_set(province)")
            ),
            "payer_id",
        )
        in_area = "arrays_overlap(offer.provinces, array('*', province))"
    num_chunks = max(1, math.ceil(plans.count() / plans_per_sheet))
    plan_chunks = plans.groupBy(*cols(sheet=f"pmod(hash(payer_id), {num_chunks})")).agg(
        *cols(offers=f"collect_list(struct({', '.join(plans.columns)}))")
    )
    visit_counts = (
        encounters.where(
            f"start_ts BETWEEN {literal(now)} - INTERVAL 365 DAYS AND {literal(now)}"
        )
        .groupBy("patient_id")
        .count()
    )
    applicants = (
        patients.where(is_living(now))
        .join(visit_counts, "patient_id", "left")
        .selectExpr(
            *patients.columns,
            f"nanvl(occupation, 0) >= {literal(EMPLOYER_MANDATE_LEVEL)} AS employer_pays",
            "coalesce(count, 0) AS visits",
            f"explode(sequence(0, {num_chunks - 1})) AS sheet",
        )
    )
    affordable = f"filter(offers, offer -> (employer_pays OR income > offer.premium + offer.deductible) AND {in_area})"
    random_key = "0" if seed is None else uniform(seed, "patient_id", "offer.payer_id")
    yearly_cost = "cast(offer.premium + offer.copay * visits AS decimal(18, 2))"
    quote = record(lot=random_key, expected_cost=yearly_cost, payer_id="offer.payer_id")
    quotes = f"transform({affordable}, offer -> {quote})"
    return lookup_join(applicants, plan_chunks, ["sheet"]).select(
        *patients.columns, "visits", *cols(quotes=quotes)
    )
