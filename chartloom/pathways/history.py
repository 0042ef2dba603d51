"""Temporal queries over a patient's pathway state history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols, literal, is_in
from chartloom.operators.joins import salted_lookup_join
from chartloom.operators.ordered import Last, Max, SplitWindow, Sum
from chartloom.operators.temporal import as_of_join
from chartloom.sources.scratch import materialize


@dataclass(frozen=True)
class PriorState:
    """Check whether the patient was in state `name`, after any `since` state and within `within_days` days.

    The result is determined by the latest row that matches `name`, matches `since` or has expired. Each such row
    is encoded as an integer (a "ballot") that sorts by seq and holds the outcome modulo 3, so the maximum
    gives the result.
    """

    name: str
    since: str | None = None
    within_days: int | None = None

    @property
    def ballot_on_entry(self) -> str:
        is_relevant_state = is_in("state_name", [self.name, self.since])
        return f"IF({is_relevant_state}, 3L * seq + int(state_name = {literal(self.name)}), NULL)"

    @property
    def ballot_on_expiry(self) -> str:
        return "3L * seq + 2"

    @property
    def expiry(self) -> str:
        """SQL for the time at which a row falls out of the lookback window, or null if it never does."""
        if self.within_days is None:
            return "timestamp(NULL)"
        return f"IF(exited_at IS NULL, NULL, greatest(entered_at, exited_at + INTERVAL {int(self.within_days)} DAYS))"

    @staticmethod
    def verdict(max_encoded_outcome: str) -> str:
        return f"(pmod({max_encoded_outcome}, 3) <=> 1)"

    def holds_at(self, time: str, row_filter: str) -> str:
        """Build a SQL aggregate that evaluates the check at `time` over the state rows matching `row_filter`."""
        encoded_outcome = f"IF({self.expiry} <= {time}, {self.ballot_on_expiry}, {self.ballot_on_entry})"
        return self.verdict(f"max({encoded_outcome}) FILTER (WHERE {row_filter})")

    def at_encounters(
        self, encounters: DataFrame, states: DataFrame, output_col: str
    ) -> DataFrame:
        """Evaluate the check at the start of each encounter, for each pathway the patient had entered by then."""
        keys = ["patient_id", "pathway"]
        enrollments = states.groupBy(keys).agg(*cols(enrolled_at="min(entered_at)"))
        visits = encounters.select("encounter_id", "patient_id", "start_ts")
        enrolled_visits = materialize(
            salted_lookup_join(
                visits,
                enrollments,
                ["patient_id"],
                "encounter_id",
                "inner",
                "enrolled_at <= start_ts",
            )
        )
        stack_args = f"entered_at, {self.ballot_on_entry}, {self.expiry}, {self.ballot_on_expiry}"
        events = states.selectExpr(
            *keys, f"stack(2, {stack_args}) AS (cast_at, ballot)"
        )
        joined = as_of_join(
            enrolled_visits,
            events.where("ballot IS NOT NULL"),
            keys,
            "start_ts",
            "cast_at",
            deciding=Max("ballot"),
        )
        return joined.select(
            "encounter_id", "pathway", *cols(**{output_col: self.verdict("deciding")})
        )


def condition_episodes(states: DataFrame) -> DataFrame:
    """Pair onset and end events into episodes per patient and code.

    An onset during an open episode and an end without an open episode are ignored.
    """
    events = states.where(
        "state_type IN ('ConditionOnset', 'ConditionEnd') AND code IS NOT NULL"
    ).selectExpr(
        "patient_id",
        "code",
        "pathway",
        "seq",
        "entered_at",
        "state_type = 'ConditionOnset' AS opens",
    )
    window = SplitWindow.fit(
        events, ["patient_id", "code"], ["entered_at", "pathway", "seq"]
    )
    changes = window.running(events, was_open=Last("opens", before=True)).where(
        "opens != coalesce(was_open, false)"
    )
    return (
        window.running(changes, opened=Sum("int(opens)"))
        .groupBy("patient_id", "code", *cols(episode_no="int(opened)"))
        .agg(
            *cols(
                pathway="max(pathway) FILTER (WHERE opens)",
                start_ts="min(entered_at)",
                stop_ts="max(entered_at) FILTER (WHERE NOT opens)",
            )
        )
    )
