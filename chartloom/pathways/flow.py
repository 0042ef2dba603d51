"""Visit and transition metrics for care pathway states."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.functions.times import SECOND
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import Last, running


def state_metrics(states: DataFrame, concepts: DataFrame, now: datetime) -> DataFrame:
    """Compute entry, patient and current occupant counts and dwell time for every visited or declared state."""
    dwell_seconds = f"(unix_micros(coalesce(exited_at, {literal(now)})) - unix_micros(entered_at)) div {SECOND}"
    per_patient = (
        states.groupBy("pathway", "patient_id", "state_name")
        .agg(
            *cols(
                visits="count(*)", seconds=f"sum({dwell_seconds})", last_seq="max(seq)"
            )
        )
        .selectExpr(
            "*",
            "last_seq = max(last_seq) OVER (PARTITION BY pathway, patient_id) AS is_current",
        )
    )
    declared_states = concepts.where("kind = 'pathway'").selectExpr(
        "code AS pathway",
        "explode(array_compact(state_names)) AS state_name",
        "0L AS visits",
        "0L AS seconds",
    )
    return (
        union_all([per_patient, declared_states])
        .groupBy("pathway", "state_name")
        .agg(
            *cols(
                entries="sum(visits)",
                patients="count(patient_id)",
                occupants="count_if(is_current)",
                dwell_seconds="sum(seconds)",
                mean_dwell_seconds="try_divide(sum(seconds), sum(visits))",
            )
        )
    )


def transitions(states: DataFrame) -> DataFrame:
    """Count transitions for each pair of states, with their percentage of all transitions out of the source state."""
    return (
        running(
            states,
            ["patient_id", "pathway"],
            ["seq"],
            from_state=Last("state_name", before=True),
        )
        .where("from_state IS NOT NULL")
        .groupBy("pathway", "from_state", *cols(to_state="state_name"))
        .agg(*cols(moves="count(*)"))
        .selectExpr(
            "*",
            "100 * moves / sum(moves) OVER (PARTITION BY pathway, from_state) AS percent",
        )
    )
