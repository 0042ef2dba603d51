"""Length of stay, return visits and bed occupancy."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from chartloom.functions.clinical import (
    IN_PRIMARY_CARE,
    IS_CLOSED,
    IS_EMERGENCY,
    IS_INPATIENT,
    VISIT_CLASS,
)
from chartloom.functions.sql import cols, literal, is_in
from chartloom.functions.times import HOUR, elapsed
from chartloom.operators.groups import exact_quantiles
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import Min
from chartloom.operators.temporal import as_of_join

ADMISSION_HOURS = 24


class ReturnMeasure(NamedTuple):
    """A return visit rule: an encounter matching the SQL predicate `to` within `days` after a `from_class` visit."""

    from_class: str
    to: str
    days: int


RETURN_MEASURES = {
    "ed_return_7d": ReturnMeasure("emergency", IS_EMERGENCY, 7),
    "readmission_30d": ReturnMeasure("inpatient", IS_INPATIENT, 30),
    "ed_to_primary_14d": ReturnMeasure("emergency", IN_PRIMARY_CARE, 14),
}


def with_admission_flag(visits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add `admitted`, true if the patient starts an inpatient stay within 24 hours after `start_ts`."""
    stays = encounters.where(IS_INPATIENT)
    joined = as_of_join(
        visits,
        stays,
        ["patient_id"],
        "start_ts",
        "start_ts",
        forward=True,
        next_stay=Min("start_ts"),
    )
    return joined.select(
        *visits.columns,
        *cols(
            admitted=f"(next_stay <= start_ts + INTERVAL {ADMISSION_HOURS} HOURS) IS TRUE"
        ),
    )


def compute_daily_stay_lengths(encounters: DataFrame) -> DataFrame:
    """Compute daily length-of-stay statistics for emergency visits and inpatient stays.

    Includes visit counts, the mean, exact quantiles and the emergency admission rate.
    """
    keys = ["visit_class", "visit_date"]
    visits = encounters.where(f"{IS_EMERGENCY} OR {IS_INPATIENT}").select(
        "encounter_id",
        "patient_id",
        "start_ts",
        *cols(
            visit_class=VISIT_CLASS,
            visit_date="date(start_ts)",
            hours=f"IF({IS_CLOSED}, {elapsed('start_ts', 'stop_ts', HOUR)}, NULL)",
        ),
    )
    emergency_visits = with_admission_flag(
        visits.where("visit_class = 'emergency'"), encounters
    )
    totals = (
        union_all([emergency_visits, visits.where("visit_class = 'inpatient'")])
        .groupBy(keys)
        .agg(
            *cols(
                visits="count(*)",
                closed="count(hours)",
                mean_hours="avg(hours)",
                admit_rate="avg(int(admitted))",
            )
        )
    )
    quantiles = exact_quantiles(
        visits.where("hours IS NOT NULL"),
        keys,
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
    )
    return totals.join(quantiles, keys, "left").selectExpr(
        "* EXCEPT (admit_rate)", "admit_rate"
    )


def return_visits(
    encounters: DataFrame, measures: Mapping[str, ReturnMeasure] = RETURN_MEASURES
) -> DataFrame:
    """Find the next qualifying encounter for each closed visit and applicable measure."""
    class_filter = is_in(
        VISIT_CLASS, sorted({measure.from_class for measure in measures.values()})
    )
    index_visits = encounters.where(f"{IS_CLOSED} AND {class_filter}").selectExpr(
        "encounter_id", "patient_id", "stop_ts", f"{VISIT_CLASS} AS visit_class"
    )
    candidates = encounters.where(
        " OR ".join(measure.to for measure in measures.values())
    )
    aggs = {
        name: Min(f"IF({measure.to}, struct(start_ts, encounter_id), NULL)")
        for name, measure in measures.items()
    }
    stack_args = ", ".join(
        f"'{name}', visit_class = {literal(measure.from_class)},"
        f" IF({name}.start_ts <= stop_ts + INTERVAL {measure.days} DAYS, {name}, NULL)"
        for name, measure in measures.items()
    )
    return (
        as_of_join(
            index_visits,
            candidates,
            ["patient_id"],
            "stop_ts",
            "start_ts",
            strict=True,
            forward=True,
            **aggs,
        )
        .selectExpr(
            "encounter_id",
            "stop_ts",
            f"stack({len(measures)}, {stack_args}) AS (measure, applies, following)",
        )
        .where("applies")
        .select(
            "encounter_id",
            "measure",
            *cols(
                returned="following IS NOT NULL",
                next_encounter_id="following.encounter_id",
                gap_hours=elapsed("stop_ts", "following.start_ts", HOUR),
            ),
        )
    )


def compute_bed_census(encounters: DataFrame, now: datetime) -> DataFrame:
    """Count occupied beds per organization at each midnight up to `now`.

    Admissions and discharges are pre-aggregated, so the running total processes at most one row per
    organization and day.
    """

    def ceil_to_date(timestamp_col: str) -> str:
        return f"date({timestamp_col} - INTERVAL 1 MICROSECOND) + 1"

    window = "OVER (PARTITION BY organization_id ORDER BY day)"
    return (
        encounters.where(f"{IS_INPATIENT} AND organization_id IS NOT NULL")
        .select(
            "organization_id",
            *cols(
                arrives=ceil_to_date("start_ts"),
                leaves=f"least({ceil_to_date('stop_ts')}, date({literal(now)}) + 1)",
                is_open="stop_ts IS NULL",
            ),
        )
        .where("arrives < leaves")
        .selectExpr(
            "organization_id",
            "is_open",
            "stack(2, arrives, 1, leaves, -1) AS (day, change)",
        )
        .groupBy("organization_id", "day")
        .agg(*cols(change="sum(change)", open_change="sum(IF(is_open, change, 0))"))
        .select(
            "*",
            *cols(
                occupied=f"sum(change) {window}",
                open_stays=f"sum(open_change) {window}",
                until=f"lead(day) {window}",
            ),
        )
        .where("occupied > 0")
        .selectExpr(
            "organization_id",
            "explode(sequence(day, until - 1)) AS census_date",
            "occupied",
            "open_stays",
        )
    )
