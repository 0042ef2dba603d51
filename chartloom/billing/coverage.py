"""Insurance coverage periods and premiums."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.functions.times import age_years
from chartloom.operators.joins import lookup_join

ADULT_AGE = 18
FINAL_PERIOD_DAYS = 365

# A patient's periods are exploded from a single array, which bounds the size of each window partition.
_ENROLMENT_WINDOW = "OVER (PARTITION BY patient_id ORDER BY start_ts, listed)"


def coverage_periods(patients: DataFrame, payers: DataFrame) -> DataFrame:
    """Build one coverage period per enrolment, ending when the next starts. Unknown payers count as uninsured.

    Membership and ownership carry forward until the payer changes or the patient enrols at `ADULT_AGE`.
    """
    enrolments = (
        patients.selectExpr(
            "patient_id", "birth_date", "posexplode(plans) AS (listed, plan)"
        )
        .selectExpr(
            "* EXCEPT (plan)",
            "plan.start_ts",
            "plan.payer_id AS named",
            "plan.secondary_payer_id AS named_secondary",
        )
        .where("start_ts IS NOT NULL")
        .join(
            payers.selectExpr("payer_id AS named", "payer_id", "programme"),
            "named",
            "left",
        )
        .join(
            payers.selectExpr(
                "payer_id AS named_secondary", "payer_id AS secondary_payer_id"
            ),
            "named_secondary",
            "left",
        )
    )
    age = age_years("birth_date", "start_ts")
    is_continuation = (
        f"(payer_id <=> lag(payer_id) {_ENROLMENT_WINDOW} AND {age} != {ADULT_AGE})"
    )
    owner = f"IF({age} < {ADULT_AGE} AND programme != 'low_income', 'Guardian', 'Self')"
    return enrolments.select(
        "*",
        *cols(new_owner=f"IF(payer_id IS NULL OR {is_continuation}, NULL, {owner})"),
    ).select(
        "patient_id",
        *cols(
            period_no=f"row_number() {_ENROLMENT_WINDOW}",
            start_ts="start_ts",
            stop_ts=f"coalesce(lead(start_ts) {_ENROLMENT_WINDOW}, start_ts + INTERVAL {FINAL_PERIOD_DAYS} DAYS)",
            payer_id="payer_id",
            secondary_payer_id="secondary_payer_id",
            member_no=f"IF(payer_id IS NULL, NULL, int(count(new_owner) {_ENROLMENT_WINDOW}))",
            ownership=f"IF(payer_id IS NULL, NULL, last(new_owner, true) {_ENROLMENT_WINDOW})",
        ),
    )


def with_coverage(df: DataFrame, periods: DataFrame, ts_col: str) -> DataFrame:
    """Add period_no, payer_id, secondary_payer_id and member_no from the patient's coverage as of `ts_col`.

    Timestamps outside every period fall back to the patient's last period.
    """
    patient_window = "OVER (PARTITION BY patient_id)"
    intervals = periods.select(
        "patient_id",
        "period_no",
        "payer_id",
        "secondary_payer_id",
        "member_no",
        *cols(
            _from="start_ts",
            _until="stop_ts",
            _is_last=f"period_no = max(period_no) {patient_window}",
            _first_from=f"min(start_ts) {patient_window}",
        ),
    )
    condition = f"IF(_is_last, {ts_col} >= _from OR {ts_col} < _first_from, {ts_col} >= _from AND {ts_col} < _until)"
    return lookup_join(df, intervals, ["patient_id"], where=condition).drop(
        "_from", "_until", "_is_last", "_first_from"
    )


def calculate_premiums(
    periods: DataFrame, patients: DataFrame, payers: DataFrame, now: datetime
) -> DataFrame:
    """Calculate the `premium` accrued up to `now` for each period and payer, primary or secondary.

    Premiums are due at midnight on the first day of each month within the period, until the patient's death.
    """

    def month_index_before(ts: str) -> str:
        previous_ts = f"({ts} - INTERVAL 1 MICROSECOND)"
        return f"(year({previous_ts}) * 12 + month({previous_ts}))"

    end_ts = f"least(stop_ts, timestamp(death_date), {literal(now)})"
    return (
        periods.join(patients.select("patient_id", "death_date"), "patient_id")
        .selectExpr(
            "patient_id",
            f"greatest(0, {month_index_before(end_ts)} - {month_index_before('start_ts')}) AS months",
            "explode(array(payer_id, secondary_payer_id)) AS payer_id",
        )
        .join(payers.select("payer_id", "monthly_premium"), "payer_id")
        .selectExpr("patient_id", "payer_id", "months * monthly_premium AS premium")
    )
