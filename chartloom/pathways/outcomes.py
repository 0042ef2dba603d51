"""Pathway outcome probabilities, modelling the observed transitions as an absorbing Markov chain.

States are eliminated one at a time: every transition into a state is replaced by transitions to its successors.
The method is exact and subtraction-free, so it stays numerically stable even when a loop's probability is close
to 1 (Grassmann, Taksar and Heyman, 1985). States are hash-partitioned into blocks, and each pass eliminates one
block from the transitions of all blocks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.operators.joins import lookup_join
from chartloom.sources.scratch import materialize

_TRANSITIONS_SCHEMA = "pathway string, n_blocks int, block int, from_state string, to_state string, chance double, fewest int"


def compute_absorption_probabilities(
    moves: DataFrame, block_size: int = 512
) -> DataFrame:
    """Compute the absorption probability and shortest path length from each state to each final state.

    `moves` is the output of `transitions`. Each task holds the outgoing transitions of two blocks of about
    `block_size` states. The block size affects performance but not the result.
    """
    moves = materialize(moves)
    source_states = moves.select("pathway", "from_state").distinct()
    block_counts = source_states.groupBy("pathway").agg(
        *cols(n_blocks=f"int(ceil(count(*) / {block_size}))")
    )
    edges = lookup_join(moves, block_counts, ["pathway"], "inner").selectExpr(
        "pathway",
        "n_blocks",
        "pmod(hash(from_state), n_blocks) AS block",
        "from_state",
        "to_state",
        "percent / 100 AS chance",
        "1 AS fewest",
    )
    for block in range(
        block_counts.selectExpr("coalesce(max(n_blocks), 0)").first()[0]
    ):
        task_edges = edges.selectExpr(
            "*",
            f"block = {block} AS eliminated",
            f"explode(IF(block = {block}, sequence(0, n_blocks - 1), array(block))) AS task",
        )
        edges = materialize(
            task_edges.groupBy("pathway", "task").applyInPandas(
                _eliminate_states, _TRANSITIONS_SCHEMA
            )
        )
    absorbed = lookup_join(
        edges,
        source_states.toDF("pathway", "to_state"),
        ["pathway", "to_state"],
        "left_anti",
    )
    return absorbed.select(
        "pathway",
        *cols(
            state_name="from_state",
            final_state="to_state",
            probability="least(chance, 1D)",
            fewest_moves="fewest",
        ),
    )


def _eliminate_states(moves: pd.DataFrame) -> pd.DataFrame:
    """Bypass every `eliminated` state that has a successor, and return the transitions of the task's own block."""
    state_ids, state_names = pd.factorize(pd.concat([moves.from_state, moves.to_state]))
    sources, targets = np.split(state_ids, 2)
    # A distance of 0 means there is no path between the two states.
    prob, dist = (
        np.zeros((sources.max() + 1, len(state_names)), dtype)
        for dtype in (np.float64, np.int32)
    )
    prob[sources, targets], dist[sources, targets] = moves.chance, moves.fewest
    for state in np.unique(sources[moves.eliminated]):
        prob[state, state] = dist[state, state] = 0
        predecessors = np.flatnonzero(dist[:, state])
        successors = np.flatnonzero(dist[state])
        if len(successors):
            prob[state, successors] /= prob[state, successors].sum() or 1
            bypass_idx = np.ix_(predecessors, successors)
            prob[bypass_idx] += np.outer(
                prob[predecessors, state], prob[state, successors]
            )
            direct = dist[bypass_idx]
            via_state = np.add.outer(dist[predecessors, state], dist[state, successors])
            dist[bypass_idx] = np.where(
                direct > 0, np.minimum(direct, via_state), via_state
            )
            prob[predecessors, state] = dist[predecessors, state] = 0

    block_states = np.unique(sources[moves.block == moves.task])
    rows, columns = np.nonzero(dist[block_states])
    first_row = moves.iloc[0]
    return pd.DataFrame(
        {
            "pathway": first_row.pathway,
            "n_blocks": first_row.n_blocks,
            "block": first_row.task,
            "from_state": state_names[block_states[rows]],
            "to_state": state_names[columns],
            "chance": prob[block_states[rows], columns],
            "fewest": dist[block_states[rows], columns],
        }
    )
