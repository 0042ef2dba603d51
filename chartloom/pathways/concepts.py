"""Clinical code usage, per code and rolled up the concept hierarchy."""

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.operators.graphs import ancestors
from chartloom.operators.joins import lookup_join, union_all


def union_coded_facts(
    encounters: DataFrame, entries: DataFrame, observations: DataFrame
) -> DataFrame:
    """Union all coded records into one table of source, patient_id, code and description."""
    sources = (
        (encounters, "'encounter'"),
        (entries, "kind"),
        (observations, "'observation'"),
    )
    return union_all(
        [
            df.selectExpr(f"{source} AS source", "patient_id", "code", "description")
            for df, source in sources
        ]
    )


def build_inventory(facts: DataFrame) -> DataFrame:
    """Return each code's most frequent description, distinct description count, sources and usage count."""
    return (
        facts.groupBy("code", "description", "source")
        .count()
        .groupBy("code", "description")
        .agg(*cols(count="sum(count)", used_in="collect_list(source)"))
        .groupBy("code")
        .agg(
            *cols(
                display="min_by(description, struct(-count, description)) FILTER (WHERE description IS NOT NULL)",
                displays="count(description)",
                sources="array_join(sort_array(array_distinct(flatten(collect_set(used_in)))), ',')",
                uses="sum(count)",
            )
        )
    )


def roll_up_concepts(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Count facts and distinct patients for each code and all of its ancestors in the concept hierarchy."""
    code_ancestors = ancestors(concepts.select("code", "parent_code")).toDF(
        "code", "ancestor"
    )
    return (
        lookup_join(
            facts.groupBy("code", "patient_id").count(), code_ancestors, ["code"]
        )
        .selectExpr(
            "coalesce(ancestor, code) AS code",
            "coalesce(ancestor, code) = code AS is_own",
            "patient_id",
            "count",
        )
        .groupBy("code")
        .agg(
            *cols(
                direct_facts="sum(IF(is_own, count, 0))",
                facts="sum(count)",
                patients="count(DISTINCT patient_id)",
            )
        )
        .join(concepts.select("code", "display"), "code", "left")
        .select("code", "display", "direct_facts", "facts", "patients")
    )
