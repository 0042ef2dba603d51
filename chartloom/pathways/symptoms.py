"""Symptoms recorded along care pathways."""

from datetime import datetime

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal
from chartloom.functions.times import age_years, end_micros
from chartloom.operators.temporal import join_intervals

ACTIVE_SEVERITY = 20

_IS_SYMPTOM = "state_type = 'Symptom' AND code IS NOT NULL"


def get_current_severity(states: DataFrame, now: datetime) -> DataFrame:
    """Return the maximum current severity per patient and symptom, across the pathways where it is unresolved."""
    return (
        states.where(f"{_IS_SYMPTOM} AND entered_at <= {literal(now)}")
        .groupBy("patient_id", "code", "pathway")
        .agg(*cols(unresolved="max_by(IF(resolved, NULL, severity), seq)"))
        .groupBy("patient_id", *cols(symptom="code"))
        .agg(
            *cols(
                open_causes="int(count(unresolved))",
                severity="greatest(max(unresolved), 0)",
            )
        )
        .selectExpr("*", f"severity >= {ACTIVE_SEVERITY} AS active")
    )


def episode_symptoms(
    episodes: DataFrame, states: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return each episode with its start and stop ages and its symptoms, formatted like `fatigue:12;pain:40:35`.

    The string is pre-aggregated by day, so no single task has to collect all the raw rows of a long episode.
    """
    episode_keys = ["patient_id", "code", "episode_no"]
    symptom_events = states.where(f"{_IS_SYMPTOM} AND severity IS NOT NULL").selectExpr(
        "patient_id", "pathway", "code AS symptom", "entered_at", "seq", "severity"
    )
    spans = episodes.select(
        "*",
        *cols(
            span_start="unix_micros(start_ts)", span_stop=f"{end_micros('stop_ts')} + 1"
        ),
    )
    symptom_summaries = (
        join_intervals(
            symptom_events, spans, ["patient_id", "pathway"], "unix_micros(entered_at)"
        )
        .groupBy(*episode_keys, "symptom", *cols(day="date(entered_at)"))
        .agg(
            *cols(
                text="array_join(sort_array(collect_list(struct(entered_at, seq, severity))).severity, ':')"
            )
        )
        .groupBy(*episode_keys, "symptom")
        .agg(
            *cols(
                text="concat_ws(':', symptom, sort_array(collect_list(struct(day, text))).text)"
            )
        )
        .groupBy(episode_keys)
        .agg(
            *cols(
                kinds="count(*)",
                text="array_join(sort_array(collect_list(struct(symptom, text))).text, ';')",
            )
        )
    )
    return (
        episodes.join(patients.select("patient_id", "birth_date"), "patient_id", "left")
        .join(symptom_summaries, episode_keys, "left")
        .select(
            *episode_keys,
            *cols(
                age_start=age_years("birth_date", "start_ts"),
                age_stop=age_years("birth_date", "stop_ts"),
                symptom_count="int(coalesce(kinds, 0))",
                symptoms="coalesce(text, '')",
            ),
        )
    )
