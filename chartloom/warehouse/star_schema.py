"""A star schema for clinical entries, with sequential, stable surrogate keys in its dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.operators.ordered import with_row_number
from chartloom.sources.concurrency import run_concurrently
from chartloom.sources.scratch import materialize
from chartloom.sources.store import TableStore


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose `attributes` come from the entry with the lowest `entry_id` for each natural key."""

    table: str
    natural_key: str
    surrogate_key: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    first_id: int = 1

    def new_members(self, store: TableStore, entries: DataFrame) -> DataFrame:
        """Return members missing from the stored dimension, with the next surrogate keys in first-seen order."""
        attributes = {
            name: f"min_by({source}, entry_id)"
            for name, source in self.attributes.items()
        }
        members = entries.groupBy(self.natural_key).agg(
            *cols(first_entry="min(entry_id)", **attributes)
        )
        last_id = self.first_id - 1
        if store.has(self.table):
            existing = store.read(self.table)
            members = members.join(existing, self.natural_key, "left_anti")
            last_id = last_id + existing.count()
        numbered = with_row_number(materialize(members), [], ["first_entry"], "arrival")
        return materialize(
            numbered.selectExpr(
                f"{last_id} + arrival AS {self.surrogate_key}",
                self.natural_key,
                *attributes,
            )
        )


DIMENSIONS = (
    Dimension("dim_patient", "patient_id", "patient_key"),
    Dimension("dim_concept", "code", "concept_key", {"concept_name": "description"}),
)


def load_entries(store: TableStore, entries: DataFrame, load_no: int) -> None:
    """Add new dimension members and append entries to `fact_entry` with surrogate keys. Idempotent per `load_no`."""
    step = f"load:{load_no}"
    if store.applied(step):
        return
    inserts = run_concurrently(
        store.spark,
        [partial(dimension.new_members, store, entries) for dimension in DIMENSIONS],
    )
    facts = entries.selectExpr("*", f"{load_no} AS load_no")
    with store.commit(step) as commit:
        for dimension, new_rows in zip(DIMENSIONS, inserts):
            commit.append(dimension.table, new_rows)
            members = (
                new_rows.unionByName(store.read(dimension.table))
                if store.has(dimension.table)
                else new_rows
            )
            facts = facts.join(
                members.select(dimension.natural_key, dimension.surrogate_key),
                dimension.natural_key,
            )
            facts = facts.drop(dimension.natural_key, *dimension.attributes.values())
        commit.append("fact_entry", facts)
