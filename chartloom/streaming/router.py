"""Route change notifications to business topics as envelopes, with retries and dead-lettering."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chartloom.events.envelopes import Publisher, build_envelope_json, with_event_fields
from chartloom.events.notifications import VersionSource, route_changes
from chartloom.events.routing import TOPICS, Topics
from chartloom.functions.sql import cols, literal
from chartloom.operators.ordered import top_per_key
from chartloom.sources.compaction import GrowingTable, compact_if_due
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore
from chartloom.streaming.batches import run_stream, filter_new_messages

OUTCOMES = GrowingTable("outcomes", ["message_id"], "received_day")
OUTGOING = GrowingTable("topics", ["message_id"], "topic")
ROUTER_TABLES = (OUTCOMES, OUTGOING, GrowingTable("waiting", ["message_id"]))


@dataclass(frozen=True)
class ChangeRouter:
    """Routes change notifications into three store tables that are updated atomically.

    `outcomes` logs every attempt. `topics` holds outgoing messages partitioned by topic, including
    dead letters. `waiting` is the retry queue of failed messages with attempts left. Envelopes are
    timestamped with `now`, or with wall-clock time if it is None.
    """

    store: TableStore
    now: datetime | None = None
    topics: Topics = TOPICS
    publisher: Publisher = Publisher()
    max_attempts: int = 5
    accept_bare_names: bool = False

    def consume(
        self,
        bus: DataFrame,
        get_version_source: Callable[[], VersionSource],
        every: str | None = None,
    ) -> None:
        """Make the first routing attempt for each notification on the stream, ignoring redeliveries.

        `get_version_source` returns the resource lookup and is called once per batch. If the trigger
        interval `every` is set, each batch also processes the retry queue.
        """

        def process_batch(commit: Commit, batch: DataFrame) -> None:
            new_messages = filter_new_messages(
                top_per_key(batch, ["message_id"], ["received_at"]),
                self.store,
                OUTCOMES,
            )
            messages = new_messages.selectExpr("*", "1 AS attempt")
            write_retries = commit.append
            if every and self.store.has("waiting"):
                messages = messages.unionByName(self._next_attempts())
                write_retries = commit.replace
            write_retries(
                "waiting", self._attempt(commit, messages, get_version_source())
            )

        feed = bus.where(f"topic = {literal(self.topics.changes)}").select(
            "message_id", "received_at", "body"
        )
        run_stream(feed, self.store, process_batch, every, ROUTER_TABLES)

    def retry(self, version_source: VersionSource) -> None:
        """Retry each message in the retry queue once. Call this between runs of `consume`."""
        with self.store.commit() as commit:
            commit.replace(
                "waiting", self._attempt(commit, self._next_attempts(), version_source)
            )
        compact_if_due(self.store, ROUTER_TABLES, self.store.version)

    def waiting(self) -> DataFrame:
        return self.store.read("waiting")

    def outcomes(self) -> DataFrame:
        return self.store.read("outcomes")

    def published(self) -> DataFrame:
        """Return the envelopes on business topics: message_id, topic, origin and the JSON `value`."""
        return self.store.read("topics").where(
            f"topic != {literal(self.topics.dead_changes)}"
        )

    def dead_letters(self) -> DataFrame:
        """Return the messages that exhausted their retries, with the original body as `value`."""
        return self.store.read("topics").where(
            f"topic = {literal(self.topics.dead_changes)}"
        )

    def failures(self) -> DataFrame:
        """Return the reason, attempt count and dead-letter status of each message whose first attempt failed."""
        return (
            self.outcomes()
            .where("status = 'error' OR attempt > 1")
            .groupBy("message_id")
            .agg(
                *cols(
                    reason="min_by(reason, attempt)",
                    attempts="max(attempt)",
                    dead_lettered=f"count_if(status = 'error') >= {self.max_attempts}",
                )
            )
        )

    def _next_attempts(self) -> DataFrame:
        return self.waiting().selectExpr("* EXCEPT (attempt)", "attempt + 1 AS attempt")

    def _attempt(
        self, commit: Commit, messages: DataFrame, version_source: VersionSource
    ) -> DataFrame:
        """Route each message once, publish and log the results, and return the messages to retry."""
        routed = route_changes(
            messages, version_source, self.topics, self.accept_bare_names
        )
        payload_expr = f"CASE status WHEN 'ok' THEN {build_envelope_json(self.publisher)} WHEN 'error' THEN body END"
        attempts = materialize(
            with_event_fields(routed, self.now or datetime.now(UTC)).select(
                "message_id",
                "received_at",
                "attempt",
                "status",
                "reason",
                "topic",
                *cols(value=payload_expr),
            )
        )
        is_exhausted = f"attempt >= {self.max_attempts}"
        outgoing = attempts.where(
            f"status = 'ok' OR (status = 'error' AND {is_exhausted})"
        ).select(
            "message_id",
            "value",
            *cols(
                origin=literal(self.publisher.origin),
                topic=f"coalesce(topic, {literal(self.topics.dead_changes)})",
            ),
        )
        outcomes = attempts.selectExpr(
            "* EXCEPT (value)", "date(received_at) AS received_day"
        )
        OUTGOING.append(commit, outgoing)
        OUTCOMES.append(commit, outcomes)
        return attempts.where(f"status = 'error' AND NOT {is_exhausted}").selectExpr(
            "message_id", "received_at", "value AS body", "attempt"
        )
