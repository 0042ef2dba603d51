"""Plain Python reference implementations of the numeric jobs."""

import math
from collections import Counter
from statistics import NormalDist

from tests.support.plain_json import first, group_by
from tests.support.tables import read_rows


def age_in_months(birth_date, as_of) -> int:
    return max(
        0,
        (as_of.year - birth_date.year) * 12
        + as_of.month
        - birth_date.month
        - (as_of.day < birth_date.day),
    )


def read_numeric_observations(extract_dir) -> list[dict]:
    return [
        row
        for row in read_rows(extract_dir, "observations")
        if row["value_num"] is not None and math.isfinite(row["value_num"])
    ]


def _placed(value: float, point: dict | None) -> dict:
    if point is None:
        return {"z": None, "percentile": 99.0}
    power = point["l"]
    median = point["m"]
    sigma = point["s"]
    if None in (power, median, sigma) or min(value, median, sigma) <= 0:
        return {"z": None, "percentile": None}
    z = (
        ((value / median) ** power - 1) / (power * sigma)
        if power
        else math.log(value / median) / sigma
    )
    return {"z": z, "percentile": 100 * NormalDist().cdf(z)}


def compute_growth_percentiles(extract_dir):
    patients = {row["patient_id"]: row for row in read_rows(extract_dir, "patients")}
    charts = {
        row["code"]: row["growth_chart"] or []
        for row in read_rows(extract_dir, "concepts")
    }
    sorted_observations = sorted(
        read_numeric_observations(extract_dir), key=lambda row: row["value_num"]
    )
    max_values = {
        (row["patient_id"], row["observed_at"], row["code"]): row["value_num"]
        for row in sorted_observations
    }
    for (patient_id, observed_at, code), value in max_values.items():
        if code not in ("8302-2", "29463-7", "39156-5") or patient_id not in patients:
            continue
        age = age_in_months(patients[patient_id]["birth_date"], observed_at)
        points = [
            point
            for point in charts[code]
            if point and point["gender"] == patients[patient_id]["gender"]
        ]
        row = {"patient_id": patient_id, "observed_at": observed_at}
        if point := first(points, lambda point: point["age_months"] == age):
            yield row | {"chart": code} | _placed(value, point)
        if (
            code == "29463-7"
            and age <= 36
            and (height := max_values.get((patient_id, observed_at, "8302-2")))
            is not None
        ):
            points_above_height = [
                point
                for point in points
                if point["length_cm"] is not None and point["length_cm"] > height
            ]
            yield row | {"chart": "weight_for_length"} | _placed(
                value,
                min(
                    points_above_height,
                    key=lambda point: point["length_cm"],
                    default=None,
                ),
            )


def compute_pathway_outcome_probabilities(extract_dir):
    """Estimate Markov chain absorption probabilities by repeatedly applying the observed transition probabilities."""
    sorted_states = sorted(
        read_rows(extract_dir, "pathway_states"), key=lambda row: row["seq"]
    )
    for pathway, rows in group_by(sorted_states, lambda row: row["pathway"]).items():
        transition_counts = {}
        for history in group_by(rows, lambda row: row["patient_id"]).values():
            for row, next_row in zip(history, history[1:]):
                transition_counts.setdefault(row["state_name"], Counter())[
                    next_row["state_name"]
                ] += 1
        for start_state in transition_counts:
            probabilities, min_steps = {start_state: 1.0}, {}
            for step in range(1, 1000):
                previous_probabilities = probabilities
                probabilities = Counter()
                for state, probability in previous_probabilities.items():
                    outgoing_counts = transition_counts.get(state, Counter([state]))
                    for next_state, count in outgoing_counts.items():
                        probabilities[next_state] += (
                            probability * count / outgoing_counts.total()
                        )
                        min_steps.setdefault(next_state, step)
            for final_state in probabilities.keys() - transition_counts.keys():
                outcome = {
                    "final_state": final_state,
                    "probability": probabilities[final_state],
                    "fewest_moves": min_steps[final_state],
                }
                yield {"pathway": pathway, "state_name": start_state} | outcome
