"""Jobs over care pathways and the concept map."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.pathways import concepts, flow, history, outcomes, symptoms
from chartloom.sources.extract import EXTRACT_TIME, Extract
from chartloom.sources.scratch import materialize


def state_metrics(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report visit counts and dwell time for every state of every pathway, including unvisited states."""
    extract = Extract(spark, data_dir)
    return flow.state_metrics(extract.pathway_states, extract.concepts, now)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions between states in each pathway."""
    return flow.transitions(Extract(spark, data_dir).pathway_states)


def pathway_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of ending in each final state from each state, using the observed transitions."""
    return outcomes.compute_absorption_probabilities(transition_matrix(spark, data_dir))


def prior_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for every encounter whether the patient was treated within the past year and has not recovered since."""
    extract = Extract(spark, data_dir)
    treatment_check = history.PriorState("Treatment", since="Recovery", within_days=365)
    return treatment_check.at_encounters(
        extract.encounters, extract.pathway_states, "treated"
    )


def condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair onset and end events into condition episodes per patient and code."""
    return history.condition_episodes(Extract(spark, data_dir).pathway_states)


def episode_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symptoms and severities recorded during each condition episode."""
    extract = Extract(spark, data_dir)
    episodes = materialize(history.condition_episodes(extract.pathway_states))
    return symptoms.episode_symptoms(episodes, extract.pathway_states, extract.patients)


def symptom_severity(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each patient's current severity per symptom, across all of its unresolved causes."""
    return symptoms.get_current_severity(Extract(spark, data_dir).pathway_states, now)


def concept_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every code in use, with its description and where it is used."""
    extract = Extract(spark, data_dir)
    return concepts.build_inventory(
        concepts.union_coded_facts(
            extract.encounters, extract.clinical_entries, extract.observations
        )
    )


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clinical activity along the concept hierarchy, with subtotals for every group at any depth."""
    extract = Extract(spark, data_dir)
    facts = concepts.union_coded_facts(
        extract.encounters, extract.clinical_entries, extract.observations
    )
    return concepts.roll_up_concepts(facts, extract.concepts)
