import pytest

from chartloom.pathways import jobs
from chartloom.pathways.outcomes import compute_absorption_probabilities
from tests.support import plain_scores
from tests.support.tables import assert_same_rows, create_dataframe, write_extract


def test_outcome_probabilities_match_reference_implementation(spark, medium_dir):
    assert_same_rows(
        jobs.pathway_outcome_odds(spark, medium_dir),
        plain_scores.compute_pathway_outcome_probabilities(medium_dir),
    )


@pytest.mark.parametrize("block_states", [512, 2, 1])
def test_closed_cycle_reduces_absorption_probability(spark, tmp_path, block_states):
    sequences = [
        ("a", "start start wait done"),
        ("a", "start wait done"),
        ("a", "start trap pit trap"),
        ("b", "x y x"),
    ]
    states = [
        {
            "patient_id": str(patient_id),
            "pathway": pathway,
            "seq": 10 * seq,
            "state_name": state_name,
        }
        for patient_id, (pathway, sequence) in enumerate(sequences)
        for seq, state_name in enumerate(sequence.split())
    ]
    transitions_df = jobs.transition_matrix(
        spark, write_extract(tmp_path, pathway_states=states)
    )
    expected = [
        {
            "pathway": "a",
            "state_name": "start",
            "final_state": "done",
            "probability": 2 / 3,
            "fewest_moves": 2,
        },
        {
            "pathway": "a",
            "state_name": "wait",
            "final_state": "done",
            "probability": 1.0,
            "fewest_moves": 1,
        },
    ]
    assert_same_rows(
        compute_absorption_probabilities(transitions_df, block_states), expected
    )


def test_long_chain_with_high_self_loop_probability_is_solved_exactly(spark):
    # In a symmetric 1D random walk, the absorption probability at each end is proportional to the
    # starting distance from the opposite end.
    transitions = [
        ("line", str(state), str(state + step), 0.05 if step else 99.9)
        for state in range(1, 2501)
        for step in (-1, 0, 1)
    ]
    transitions_df = create_dataframe(
        spark,
        "pathway string, from_state string, to_state string, percent double",
        transitions,
    )
    expected = [
        dict(
            pathway="line",
            state_name=str(state),
            final_state=str(end),
            probability=1 - distance / 2501,
            fewest_moves=distance,
        )
        for state in range(1, 2501)
        for end, distance in ((0, state), (2501, 2501 - state))
    ]
    assert_same_rows(compute_absorption_probabilities(transitions_df), expected)
