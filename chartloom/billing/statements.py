"""Billing outputs: the transaction ledger, claim headers and payer extracts."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.billing.claims import ENCOUNTER_CLAIM_ID, PAID_BY_PAYER, money
from chartloom.billing.coverage import ADULT_AGE
from chartloom.functions.clinical import VISIT_CLASS, is_living
from chartloom.functions.sql import cols, case_when, literal, is_in, recode, record
from chartloom.functions.times import age_years, end_micros
from chartloom.operators.joins import broadcast_if_few, lookup_join, union_all
from chartloom.operators.ordered import Max, with_row_number, top_per_key
from chartloom.operators.temporal import as_of_join, trim_overlapping_intervals
from chartloom.sources.scratch import materialize

MAX_DIAGNOSES = 8

# Department numbers by encounter class.
_DEPARTMENTS = {
    "ambulatory": 1,
    "outpatient": 2,
    "inpatient": 3,
    "emergency": 4,
    "urgentcare": 5,
    "wellness": 20,
}
_CHILD_WELLNESS_DEPARTMENT = 10
_OTHER_DEPARTMENT = 99

# The entry kinds in the payer extract, in line order, and the encounter classes billed as inpatient facility claims.
_EXTRACT_KINDS = ("condition", "procedure", "medication", "device")
_INPATIENT_FACILITY_CLASSES = (
    "emergency",
    "ambulatory",
    "inpatient",
    "wellness",
    "urgentcare",
)


def is_settled(now: datetime) -> str:
    """Return a SQL predicate for encounters that ended before `now` and so have no outstanding balance."""
    return f"((stop_ts < {literal(now)}) IS TRUE)"


def ledger(adjudicated: DataFrame) -> DataFrame:
    """Explode each claim line into its charge and the non-zero transactions that bring its balance to zero."""
    patient_balance = "deductible + pocket"
    secondary_balance = f"secondary_paid + {patient_balance}"
    secondary_transfer = f"IF(secondary_paid > 0, {secondary_balance}, 0)"
    patient_transfer = f"IF(payer_id IS NOT NULL, {patient_balance}, 0)"
    # (transaction type, party, amount, remaining balance)
    txn_specs = (
        ("CHARGE", None, "cost", "cost"),
        ("PAYMENT", "copay", "copay", "cost - copay"),
        ("ADJUSTMENT", None, "adjustment", "cost - copay - adjustment"),
        ("PAYMENT", "primary", PAID_BY_PAYER, secondary_balance),
        ("TRANSFEROUT", "secondary", secondary_transfer, secondary_balance),
        ("TRANSFERIN", "secondary", secondary_transfer, secondary_balance),
        ("PAYMENT", "secondary", "secondary_paid", patient_balance),
        ("TRANSFEROUT", "patient", patient_transfer, patient_balance),
        ("TRANSFERIN", "patient", patient_transfer, patient_balance),
        ("PAYMENT", "patient", patient_balance, "0"),
    )
    txn_structs = ", ".join(
        record(
            txn_type=literal(kind),
            party=f"string({literal(party)})",
            amount=money(amount),
            outstanding=money(balance),
        )
        for kind, party, amount, balance in txn_specs
    )
    posted_txns = f"filter(array({txn_structs}), step -> step.txn_type = 'CHARGE' OR step.amount > 0)"
    return adjudicated.selectExpr(
        "*", f"posexplode({posted_txns}) AS (txn_index, txn)"
    ).selectExpr(
        "claim_id",
        "line_no",
        "txn_index + 1 AS txn_no",
        "txn.*",
        "claim_ts",
        "patient_id",
        "payer_id",
        "member_no",
    )


def build_claim_headers(
    encounters: DataFrame,
    entries: DataFrame,
    patients: DataFrame,
    totals: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build one claim header per encounter with diagnoses, illness onset, department and outstanding balances.

    `totals` only needs to contain unsettled claims.
    """
    conditions = entries.where("kind = 'condition'")
    is_wellness = f"({VISIT_CLASS} <=> 'wellness')"
    is_child_wellness = (
        f"{is_wellness} AND {age_years('birth_date', 'start_ts')} < {ADULT_AGE}"
    )
    wellness_visits = encounters.where(is_wellness).join(
        patients.select("patient_id", "birth_date"), "patient_id", "left"
    )
    department_by_class = recode(VISIT_CLASS, _DEPARTMENTS, _OTHER_DEPARTMENT)
    headers = materialize(
        _with_diagnoses(
            union_all([wellness_visits, encounters.where(f"NOT {is_wellness}")]),
            conditions,
        ).select(
            "encounter_id",
            "patient_id",
            "start_ts",
            "diagnoses",
            *cols(
                claim_id=ENCOUNTER_CLAIM_ID,
                department=f"IF({is_child_wellness}, {_CHILD_WELLNESS_DEPARTMENT}, {department_by_class})",
                status=f"IF({is_settled(now)}, 'CLOSED', 'BILLED')",
            ),
        )
    )
    return (
        headers.join(_get_illness_onsets(headers, conditions), "claim_id", "left")
        .join(totals.select("claim_id", "cost", "covered_cost"), "claim_id", "left")
        .select(
            "encounter_id",
            *cols(
                diagnoses="array_join(diagnoses, ',')",
                illness_ts="least(start_ts, onset)",
            ),
            "department",
            "status",
            *cols(
                outstanding_payer=money("IF(status = 'BILLED', covered_cost, 0)"),
                outstanding_patient=money(
                    "IF(status = 'BILLED', cost - covered_cost, 0)"
                ),
            ),
        )
    )


def _with_diagnoses(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add `diagnoses`: the reason code followed by condition codes, falling back to the encounter code."""
    condition_codes = (
        top_per_key(
            conditions.where("encounter_id IS NOT NULL"),
            ["encounter_id"],
            ["start_ts", "entry_id"],
            MAX_DIAGNOSES,
        )
        .groupBy("encounter_id")
        .agg(
            *cols(
                found="sort_array(collect_list(struct(start_ts, entry_id, code))).code"
            )
        )
    )
    diagnoses = f"slice(concat(array_compact(array(reason_code)), coalesce(found, array())), 1, {MAX_DIAGNOSES})"
    return encounters.join(condition_codes, "encounter_id", "left").select(
        *encounters.columns,
        *cols(
            diagnoses=f"IF(reason_code IS NULL AND found IS NULL, array(code), {diagnoses})"
        ),
    )


def _get_illness_onsets(headers: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return each claim's earliest `onset` among the diagnosed conditions active at its start."""
    keys = ["patient_id", "code"]
    episodes = conditions.selectExpr(*keys, "entry_id", "start_ts AS onset", "stop_ts")
    spans = trim_overlapping_intervals(
        episodes, keys, "unix_micros(onset)", end_micros("stop_ts"), "entry_id"
    )
    claim_codes = headers.selectExpr(
        "claim_id",
        "patient_id",
        "start_ts",
        "explode(array_distinct(diagnoses)) AS code",
    )
    diagnoses = lookup_join(
        claim_codes,
        broadcast_if_few(conditions.select("code").distinct()),
        ["code"],
        "left_semi",
    )
    latest_span = Max("struct(span_stop, onset)")
    return (
        as_of_join(
            diagnoses,
            materialize(spans),
            keys,
            "start_ts",
            "timestamp_micros(span_start)",
            span=latest_span,
        )
        .where("span.span_stop > unix_micros(start_ts)")
        .groupBy("claim_id")
        .agg(*cols(onset="min(span.onset)"))
    )


def build_payer_extract(
    encounters: DataFrame, entries: DataFrame, adjudicated: DataFrame
) -> DataFrame:
    """Build one denormalised line, with claim totals, per encounter diagnosis, procedure, medication and device."""
    items = entries.where(
        f"{is_in('kind', _EXTRACT_KINDS)} AND encounter_id IS NOT NULL"
    ).selectExpr(
        "entry_id",
        "encounter_id",
        "kind",
        "code",
        "description",
        "reason_code",
        "start_ts AS service_start",
        "stop_ts AS service_stop",
        "cast(coalesce(base_cost, 0) AS decimal(18, 2)) AS line_cost",
    )
    item_summary = items.groupBy("encounter_id").agg(
        *cols(
            claim_cost=money("sum(line_cost)"),
            **{f"has_{kind}": f"bool_or(kind = '{kind}')" for kind in _EXTRACT_KINDS},
        )
    )
    payments = adjudicated.groupBy("claim_id", "payer_id", "member_no").agg(
        *cols(covered_cost=money(f"sum({PAID_BY_PAYER})"))
    )
    claim_type = case_when(
        [
            ("has_medication AND NOT has_procedure", "'pharmacy'"),
            ("has_device AND NOT has_procedure", "'professional-nonclinician'"),
            (is_in(VISIT_CLASS, _INPATIENT_FACILITY_CLASSES), "'inpatient-facility'"),
        ],
        otherwise="'outpatient-facility'",
    )
    claims = (
        encounters.selectExpr("*", f"{ENCOUNTER_CLAIM_ID} AS claim_id")
        .join(item_summary, "encounter_id")
        .join(payments, "claim_id")
        .select(
            "encounter_id",
            "patient_id",
            "payer_id",
            "member_no",
            "organization_id",
            "clinician_id",
            "claim_cost",
            "covered_cost",
            *cols(
                patient_paid=money("greatest(claim_cost - covered_cost, 0)"),
                claim_type=claim_type,
                claim_start="start_ts",
                claim_stop="stop_ts",
            ),
        )
    )
    order_by = [
        f"array_position({literal(_EXTRACT_KINDS)}, kind)",
        "service_start",
        "entry_id",
    ]
    lines = with_row_number(items, ["encounter_id"], order_by, "position").selectExpr(
        "* EXCEPT (position)", "int(position) AS line_no"
    )
    return lookup_join(lines, claims, ["encounter_id"], "inner")


def build_member_extract(
    periods: DataFrame, patients: DataFrame, payers: DataFrame, now: datetime
) -> DataFrame:
    """Build one row per membership, with `patient_id` and `member_no` as the join keys to the claim extract."""
    memberships = (
        periods.where("member_no IS NOT NULL")
        .groupBy("patient_id", "member_no", "payer_id", "ownership")
        .agg(
            *cols(
                covered_from="min(start_ts)",
                covered_until="max(stop_ts)",
                periods="count(*)",
            )
        )
    )
    is_active = f"covered_from <= {literal(now)} AND covered_until > {literal(now)} AND {is_living(now)}"
    return (
        memberships.join(patients, "patient_id")
        .join(payers, "payer_id")
        .select(
            *memberships.columns,
            *cols(active=is_active),
            "payer_name",
            "programme",
            "birth_date",
            "gender",
            "province",
        )
    )
