"""Annual coverage renewal, which assigns each living patient's next plan."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.billing.coverage import coverage_periods
from chartloom.billing.enrolment import (
    build_plan_quotes,
    determine_programme_eligibility,
)
from chartloom.functions.clinical import is_living
from chartloom.functions.numbers import uniform
from chartloom.functions.sql import cols, case_when, literal
from chartloom.sources.extract import Extract
from chartloom.sources.scratch import materialize
from chartloom.sources.store import TableStore


@dataclass(frozen=True)
class PlanSelectionConfig:
    """Plan selection settings: lowest cost or `at_random`, and the fraction of seniors who buy a supplement."""

    at_random: bool = False
    supplement_uptake: float = 0.8
    seed: int = 0


def build_renewals(
    patients: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    service_areas: DataFrame | None,
    now: datetime,
    config: PlanSelectionConfig = PlanSelectionConfig(),
) -> DataFrame:
    """Build each living patient's next enrolment, starting at the later of `now` and the end of their last period.

    `basis` records the first matching rule: `public` (eligible for a public programme at the start date), `kept` (the
    previous payer still offers a quote), `chosen` (the best available quote), or otherwise `uninsured`. Only members
    of the senior programme are offered a private supplement.
    """
    periods_by_patient = coverage_periods(patients, payers).groupBy("patient_id")
    candidates = materialize(
        patients.where(is_living(now))
        .join(
            periods_by_patient.agg(
                *cols(last="max(struct(period_no, stop_ts, payer_id))")
            ),
            "patient_id",
            "left",
        )
        .select(
            *(
                "patient_id",
                "birth_date",
                "death_date",
                "gender",
                "flags",
                "income",
                "occupation",
                "province",
            ),
            *cols(
                start_ts=f"greatest({literal(now)}, last.stop_ts)",
                previous_payer_id="last.payer_id",
            ),
        )
    )
    eligibility = determine_programme_eligibility(
        candidates, payers, now, aged_at="start_ts"
    ).withColumnRenamed("payer_id", "public_id")
    best_quotes = (
        build_plan_quotes(
            candidates,
            encounters,
            payers,
            now,
            config.seed if config.at_random else None,
            service_areas,
        )
        .groupBy("patient_id", "start_ts", "previous_payer_id")
        .agg(
            *cols(
                best="min(array_min(quotes))",
                stays="bool_or(array_contains(quotes.payer_id, previous_payer_id))",
            )
        )
    )
    rules = {
        "public": "public_id",
        "kept": "IF(stays, previous_payer_id, NULL)",
        "chosen": "best.payer_id",
    }
    takes_supplement = f"{uniform(config.seed, 'patient_id', 'start_ts')} < {literal(config.supplement_uptake)}"
    return best_quotes.join(eligibility, "patient_id").select(
        "patient_id",
        "start_ts",
        "previous_payer_id",
        *cols(
            basis=case_when(
                (
                    (f"{payer} IS NOT NULL", f"'{basis}'")
                    for basis, payer in rules.items()
                ),
                "'uninsured'",
            ),
            payer_id=f"coalesce({', '.join(rules.values())})",
            supplement_id="IF(programme = 'senior' AND public_id IS NOT NULL, best.payer_id, NULL)",
            secondary_payer_id=f"IF({takes_supplement}, supplement_id, NULL)",
        ),
    )


def publish_renewals(
    store: TableStore,
    extract: Extract,
    service_areas: DataFrame | None,
    now: datetime,
    config: PlanSelectionConfig = PlanSelectionConfig(),
) -> DataFrame:
    """Overwrite and return `renewals`, and rewrite `plans` for all patients with any new enrolment appended."""
    patients = extract.patients
    with store.commit() as commit:
        commit.replace(
            "renewals",
            build_renewals(
                patients, extract.encounters, extract.payers, service_areas, now, config
            ),
        )
        renewals = commit.written("renewals")
        updated_plans = "concat(coalesce(plans, array()), array(struct(start_ts, payer_id, secondary_payer_id)))"
        plan_cols = cols(plans=f"IF(basis IS NULL, plans, {updated_plans})")
        commit.replace(
            "plans",
            patients.join(renewals, "patient_id", "left").select(
                "patient_id", *plan_cols
            ),
        )
    return renewals
