"""Deduplicated event log that the streaming views are derived from."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chartloom.events.envelopes import (
    ENVELOPE_SCHEMA,
    deduplicate_events,
    parse_envelopes,
)
from chartloom.functions.documents import Json, parse_strict
from chartloom.functions.sql import (
    MAX_LISTED,
    is_in_for_scan,
    cols,
    evaluate_once,
    is_in,
)
from chartloom.functions.times import MINUTE
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import top_per_key
from chartloom.sources.compaction import GrowingTable
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore
from chartloom.streaming.batches import (
    partition_day,
    collect_distinct_days,
    filter_new_messages,
)

PANE_DURATION = 5 * MINUTE


class _EventsTable(GrowingTable):
    """Append table that drops superseded events during compaction."""

    def _folded(
        self, store: TableStore, folders: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        return drop_superseded(store, super()._folded(store, folders), folders)


class _SupersededTable(GrowingTable):
    """Tombstone table whose compaction drops ids that are no longer in `events`."""

    def _folded(
        self, store: TableStore, folders: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        return (
            super()
            ._folded(store, folders)
            .join(store.read("events", folders), "message_id", "left_semi")
        )


EVENTS = _EventsTable("events", ["occurred_at"], "event_day")
SUPERSEDED = _SupersededTable("displaced", ["message_id"], "event_day")
EVENT_KEYS = GrowingTable(
    "event_keys", ["event_key"], "key_day", ["published_at", "message_id"]
)
QUARANTINE = GrowingTable("quarantine", ["message_id"], "received_day")

EVENT_TABLES = (EVENTS, SUPERSEDED, EVENT_KEYS)
TABLES = (*EVENT_TABLES, QUARANTINE)


def pane_index(timestamp_expr: str) -> str:
    """Return SQL for a timestamp's five-minute pane index. Unlike a timestamp, it allows Parquet page skipping."""
    return f"((unix_micros({timestamp_expr}) - pmod(unix_micros({timestamp_expr}), {PANE_DURATION})) div {PANE_DURATION})"


@dataclass(frozen=True)
class Extent:
    """The `days` and `panes` covered by a set of events. `panes` is None when there are too many to list."""

    days: Sequence[date]
    panes: Sequence[int] | None

    @classmethod
    def of(cls, events: DataFrame, pane_radius: int = 0) -> "Extent":
        """Compute the extent of `events` for lookups of up to `pane_radius` panes on either side."""
        pane_rows = events.select("pane", "event_day").distinct().take(MAX_LISTED + 1)
        panes = [row.pane for row in pane_rows]
        if len(_expand_panes(panes, pane_radius, pane_radius)) > MAX_LISTED:
            return cls(collect_distinct_days(events, "event_day"), None)
        return cls(sorted({row.event_day for row in pane_rows}), panes)

    def near(self, before: int, after: int) -> str:
        """Return a scan predicate matching these panes, each extended by `before` earlier and `after` later panes."""
        return (
            "true"
            if self.panes is None
            else is_in_for_scan("pane", _expand_panes(self.panes, before, after))
        )


def _expand_panes(panes: Iterable[int], before: int, after: int) -> set[int]:
    return {pane + offset for pane in panes for offset in range(-before, after + 1)}


@dataclass(frozen=True)
class EventChange:
    """One batch's uncommitted changes to the events in `store`.

    A late-arriving duplicate with an earlier publish time (`accepted`) supersedes the stored event
    (`displaced`). The two may differ in patient, facility or time, so views must retract the stored one.
    """

    store: TableStore
    accepted: DataFrame
    displaced: DataFrame

    @property
    def is_first(self) -> bool:
        return not self.store.has("events")

    @property
    def changed(self) -> DataFrame:
        return self.accepted.unionByName(self.displaced)

    def remaining(self, days: Sequence[date]) -> DataFrame:
        """Return the events from earlier batches on the given days, excluding superseded ones."""
        return read_events(self.store, days).join(
            self.displaced, "message_id", "left_anti"
        )

    def events(self, days: Sequence[date]) -> DataFrame:
        """Return all current events on the given days with this batch applied."""
        return self.remaining(days).unionByName(
            self.accepted.where(is_in("event_day", days))
        )


def drop_superseded(
    store: TableStore, df: DataFrame, days: Iterable | None = None
) -> DataFrame:
    """Drop rows whose message was superseded by an earlier publication of the same event."""
    if not store.has("displaced"):
        return df
    return df.join(store.read("displaced", days), "message_id", "left_anti")


def read_events(store: TableStore, days: Sequence[date] | None = None) -> DataFrame:
    """Read the deduplicated events, optionally limited to the given days."""
    return drop_superseded(store, store.read("events", days), days)


def ingest_events(commit: Commit, envelopes: DataFrame) -> EventChange:
    """Append a batch's new events to `events`, partitioned by event day, and the ids they supersede to `displaced`.

    Duplicates are looked up in `event_keys`, reading only the partitions and pages that match the batch's keys.
    """
    store = commit.store
    time_columns = cols(
        pane=pane_index("occurred_at"), event_day=partition_day("occurred_at")
    )
    accepted = materialize(deduplicate_events(envelopes).select("*", *time_columns))
    superseded = accepted.limit(0)
    if store.has("events"):
        existing = materialize(deduplicate_events(EVENT_KEYS.find(store, accepted)))
        accepted = materialize(
            deduplicate_events(union_all([accepted, existing])).join(
                existing, "message_id", "left_anti"
            )
        )
        tombstones = existing.join(
            accepted.select("event_key"), "event_key", "left_semi"
        ).select("message_id", "event_day")
        if days := collect_distinct_days(tombstones, "event_day"):
            superseded = materialize(
                store.read("events", days).join(tombstones, "message_id", "left_semi")
            )
            SUPERSEDED.append(commit, tombstones)
    EVENTS.append(commit, accepted)
    EVENT_KEYS.append(
        commit,
        accepted.select(
            "event_key", "key_day", "published_at", "message_id", "event_day"
        ),
    )
    return EventChange(store, accepted, superseded)


def load_events(commit: Commit, messages: DataFrame) -> None:
    """Merge a batch of bus messages into `events`, and add new invalid ones to `quarantine`."""
    parsed = materialize(
        parse_envelopes(messages).selectExpr(
            "* EXCEPT (body)", "IF(valid, NULL, body) AS body"
        )
    )
    ingest_events(
        commit,
        parsed.where("valid").select(
            "message_id", *ENVELOPE_SCHEMA.keys, "event_key", "key_day"
        ),
    )
    invalid = parsed.where("NOT valid").selectExpr(
        "message_id",
        "bus_topic AS topic",
        "received_at",
        "body",
        "violations",
        "date(received_at) AS received_day",
    )
    new_invalid = filter_new_messages(
        top_per_key(invalid, ["message_id"], ["received_at"]), commit.store, QUARANTINE
    )
    QUARANTINE.append(commit, new_invalid)


def with_parsed_resource(events: DataFrame) -> DataFrame:
    """Parse the embedded resource into the variant column `resource_json` (null if invalid) and add its status."""
    return evaluate_once(events, resource_json=parse_strict("resource")).select(
        "*",
        *cols(
            resource_parsed="resource_json IS NOT NULL",
            resource_status=Json("resource_json").text("status"),
        ),
    )
