"""Care and insurance costs aggregated by patient and by payer."""

from pyspark.sql import DataFrame

from chartloom.billing.claims import PAID_BY_PATIENT, PAID_BY_PAYER, money
from chartloom.functions.sql import cols
from chartloom.operators.joins import union_all
from chartloom.sources.scratch import materialize

_BILLED_KINDS = ("encounter", "medication", "procedure", "immunization")


def calculate_patient_spend(
    patients: DataFrame, adjudicated: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Calculate each patient's total out-of-pocket costs, premiums and insurer payments."""
    payments = adjudicated.select(
        "patient_id",
        *cols(own=PAID_BY_PATIENT, insured=f"{PAID_BY_PAYER} + secondary_paid"),
    )
    patient_totals = (
        union_all([payments, premiums])
        .groupBy("patient_id")
        .agg(*cols(own="sum(own)", insured="sum(insured)", premium="sum(premium)"))
    )
    return patients.join(patient_totals, "patient_id", "left").select(
        "patient_id",
        *cols(
            care_expenses=money("own"),
            premiums=money("premium"),
            expenses=money("care_expenses + premiums"),
            coverage=money("insured"),
        ),
    )


def build_payer_summary(
    payers: DataFrame,
    adjudicated: DataFrame,
    periods: DataFrame,
    premiums: DataFrame,
    burden: DataFrame,
) -> DataFrame:
    """Aggregate covered and uncovered care, premium revenue, membership and mean quality of life by payer."""
    line_counts = {
        f"{label}_{kind}s": f"count_if(kind = '{kind}' AND {condition})"
        for kind in _BILLED_KINDS
        for label, condition in (("covered", "covered"), ("uncovered", "NOT covered"))
    }
    line_totals = {
        "amount_covered": f"sum({PAID_BY_PAYER})",
        "amount_uncovered": f"sum({PAID_BY_PATIENT})",
    }
    payer_pair_totals = materialize(
        adjudicated.groupBy("payer_id", "secondary_payer_id").agg(
            *cols(**line_totals, **line_counts, topped_up="sum(secondary_paid)")
        )
    )
    members = (
        periods.groupBy("patient_id", "payer_id")
        .agg(*cols(member_months="12 * count(*)"))
        .join(burden.select("patient_id", "qols"), "patient_id")
        .selectExpr("payer_id", "1 AS customers", "member_months", "qols")
    )
    payer_metrics = union_all(
        [
            payer_pair_totals,
            payer_pair_totals.selectExpr(
                "secondary_payer_id AS payer_id", "topped_up AS amount_covered"
            ),
            premiums.selectExpr("payer_id", "premium AS revenue"),
            members,
            payers.select("payer_id"),
        ]
    )
    amount_aggs = {
        name: money(f"sum({name})")
        for name in ("amount_covered", "amount_uncovered", "revenue")
    }
    count_aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*line_counts, "customers", "member_months")
    }
    return (
        payer_metrics.where("payer_id IS NOT NULL")
        .groupBy("payer_id")
        .agg(*cols(**amount_aggs, **count_aggs, qols_avg="avg(qols)"))
    )
