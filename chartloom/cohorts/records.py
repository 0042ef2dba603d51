"""Patient-level timelines, record counts and population filters."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.clinical import ENTRY_KINDS, is_living
from chartloom.functions.sql import cols, literal
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import with_row_number


def build_timeline(
    encounters: DataFrame, entries: DataFrame, observations: DataFrame, now: datetime
) -> DataFrame:
    """Union each patient's records up to `now` and add a `position` row number, newest first.

    `observations` must include `observation_id` so that duplicate rows can be distributed across tasks.
    """

    def select_events(
        df: DataFrame, time_col: str, kind_expr: str, id_col: str
    ) -> DataFrame:
        return df.where(f"{time_col} <= {literal(now)}").select(
            "patient_id",
            "code",
            "encounter_id",
            *cols(occurred_at=time_col, kind=kind_expr, tiebreak=f"hash({id_col})"),
        )

    events = union_all(
        [
            select_events(encounters, "start_ts", "'encounter'", "encounter_id"),
            select_events(entries, "start_ts", "kind", "entry_id"),
            select_events(
                observations, "observed_at", "'observation'", "observation_id"
            ),
        ]
    )
    sort_keys = [
        "-unix_micros(occurred_at)",
        "kind",
        "code",
        "encounter_id IS NULL",
        "encounter_id",
        "tiebreak",
    ]
    return with_row_number(events, ["patient_id"], sort_keys, "position").select(
        "patient_id", "position", "occurred_at", "kind", "code", "encounter_id"
    )


def count_patient_records(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Count encounters, distinct providers, observations and entries of each kind per patient."""
    aggregations = (
        (
            encounters,
            {"encounters": "count(*)", "providers": "count(DISTINCT organization_id)"},
        ),
        (observations, {"observations": "count(*)"}),
        (
            entries,
            {
                plural: f"count_if(kind = '{kind}')"
                for kind, plural in ENTRY_KINDS.items()
            },
        ),
    )
    summary = patients.select("patient_id")
    for df, count_exprs in aggregations:
        summary = summary.join(
            df.groupBy("patient_id").agg(*cols(**count_exprs)), "patient_id", "left"
        )
    return summary.fillna(0)


def select_patients(
    patients: DataFrame,
    encounters: DataFrame,
    now: datetime,
    status: str,
    min_providers: int,
) -> DataFrame:
    """Return patients with the given `status` ("alive" or "dead") seen by at least `min_providers` organizations."""
    if status not in ("alive", "dead"):
        raise ValueError(f"status must be 'alive' or 'dead', not {status!r}")
    provider_counts = (
        encounters.where(f"start_ts <= {literal(now)}")
        .groupBy("patient_id")
        .agg(*cols(providers="count(DISTINCT organization_id)"))
    )
    patient_ids = patients.where(
        is_living(now) if status == "alive" else f"NOT {is_living(now)}"
    ).select("patient_id")
    return (
        patient_ids.join(provider_counts, "patient_id", "left")
        .fillna(0)
        .where(f"providers >= {int(min_providers)}")
    )
