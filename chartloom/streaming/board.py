"""Emergency department tracking board: each patient's current stage and the queue for beds.

Duplicates of an event can reference different patients, so two streams maintain the board. The first deduplicates
events and emits a bounded number of moves per patient per batch, regardless of event volume. The second holds each
patient's latest moves as keyed state, and upserts a board row when the latest non-superseded move changes.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chartloom.events.envelopes import (
    EVENT_IDENTITY_COLUMNS,
    parse_envelopes_for_topics,
)
from chartloom.events.insights import build_insight_documents
from chartloom.events.routing import TOPICS
from chartloom.functions.sql import cols, literal, recode, record
from chartloom.functions.times import MINUTE, elapsed
from chartloom.operators.joins import lookup_join, union_all
from chartloom.operators.ordered import with_row_number, top_per_key
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, Output, TableStore
from chartloom.streaming.batches import Feed, run_feeds
from chartloom.streaming.event_log import EVENT_TABLES, ingest_events, read_events

# Maps each topic to a patient stage, in visit order.
STAGES = {
    TOPICS.triage: "triaged",
    TOPICS.admit_decision: "boarding",
    TOPICS.admit: "admitted",
    TOPICS.transfer: "transferred",
    TOPICS.discharge: "discharged",
}

# The event log is queried only when this many of a patient's latest moves have all been superseded.
MAX_MOVES_IN_STATE = 8

BOARD = BucketedTable("board", ["patient_ref"], found_by=["patient_ref"])

_MOVE_FIELDS = "since bigint, rank bigint, message_id bigint, facility string, bed_ref string, stands boolean"
_MOVE_TYPE = f"struct<{_MOVE_FIELDS}>"
_CHANGE_SCHEMA = f"patient_ref string, may_have_older boolean, {_MOVE_FIELDS}"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of local disk before it holds any keys.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class Move(NamedTuple):
    """A patient stage transition, ordered by publish time because a visit's events all carry its start time."""

    since: int
    rank: int
    message_id: int
    facility: str | None
    bed_ref: str | None
    stands: bool


def keep_board(
    bus_df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> None:
    """Update the event log in `store`, and the board in its `stages` subdirectory, from the message bus."""

    def publish_moves() -> None:
        store.read("recent_moves").write.parquet(f"{store.path}/moves", mode="append")

    # This function's name is persisted as the job name in the store's progress and checked on restart.
    def update_board(commit: Commit, changes_df: DataFrame) -> None:
        commit.replace("changes", changes_df)
        updates_df = _to_board_rows(
            _backfill_from_event_log(commit.written("changes"), store.path)
        )
        BOARD.merge(commit, updates_df, removes="stage IS NULL")

    reader = store.spark.readStream.schema(f"patient_ref string, move {_MOVE_TYPE}")
    # Use a glob so that the directory does not have to exist yet.
    moves_by_patient = reader.parquet(f"{store.path}/{{moves}}").groupBy("patient_ref")
    changes_df = moves_by_patient.applyInPandasWithState(
        _update_patient_state,
        _CHANGE_SCHEMA,
        f"moves array<{_MOVE_TYPE}>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    dedup_feed = Feed(bus_df, store, log_moves, EVENT_TABLES, after=publish_moves)
    run_feeds(
        [
            dedup_feed,
            Feed(
                changes_df,
                _open_stages_store(store),
                update_board,
                session_settings=_ROCKSDB_STATE_SETTINGS,
            ),
        ],
        trigger_interval,
    )


def log_moves(commit: Commit, messages: DataFrame) -> None:
    """Ingest a batch of bus messages and write each patient's latest accepted or superseded moves to `recent_moves`."""
    events_df = parse_envelopes_for_topics(messages, list(STAGES)).select(
        *EVENT_IDENTITY_COLUMNS, "topic", "patient_ref", "facility", "bed_ref"
    )
    ingest_result = ingest_events(commit, events_df)
    changed_moves_df = union_all(
        [
            _events_to_moves(ingest_result.accepted, stands=True),
            _events_to_moves(ingest_result.displaced, stands=False),
        ]
    )
    commit.replace(
        "recent_moves",
        top_per_key(
            changed_moves_df, ["patient_ref"], ["move DESC"], MAX_MOVES_IN_STATE
        ),
    )


def get_latest_moves(moves: Iterable[Move]) -> list[Move]:
    """Return the latest distinct moves, newest first.

    A superseded move stays superseded, so the input may contain duplicates and arrive in any order.
    """
    moves_by_id = {
        move.message_id: move
        for move in sorted(moves, key=lambda move: not move.stands)
    }
    return sorted(moves_by_id.values(), reverse=True)[:MAX_MOVES_IN_STATE]


def read_current_stages(store: TableStore) -> DataFrame:
    """Read the stored board: one row per patient with their current stage, its start time and their location."""
    return _open_stages_store(store).read(BOARD.name).drop("key_hash", "bucket")


def _open_stages_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, f"{store.path}/stages")


def _events_to_moves(events_df: DataFrame, stands: bool) -> DataFrame:
    move_expr = record(
        since="unix_micros(published_at)",
        rank=f"array_position({literal(list(STAGES))}, topic)",
        **{name: name for name in ("message_id", "facility", "bed_ref")},
        stands=literal(stands),
    )
    return events_df.where("patient_ref IS NOT NULL").select(
        "patient_ref", *cols(move=move_expr)
    )


def _update_patient_state(
    key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_moves = updated_moves = (
        [Move(*move) for move in state.get[0]] if state.exists else []
    )
    for batch in batches:
        updated_moves = get_latest_moves(
            [*updated_moves, *(Move(**move) for move in batch["move"])]
        )
    state.update(([tuple(move) for move in updated_moves],))
    previous_active_move, active_move = (
        next((move for move in moves if move.stands), None)
        for moves in (previous_moves, updated_moves)
    )
    if active_move is None or active_move != previous_active_move:
        move_fields = (
            active_move._asdict() if active_move else dict.fromkeys(Move._fields)
        )
        change = {
            "patient_ref": key[0],
            "may_have_older": not active_move
            and len(updated_moves) == MAX_MOVES_IN_STATE,
            **move_fields,
        }
        yield pd.DataFrame([list(change.values())], columns=list(change), dtype=object)


def _backfill_from_event_log(changes_df: DataFrame, events_path: str) -> DataFrame:
    """Backfill the latest move from the event log for patients whose moves in state were all superseded."""
    if (
        backfill_keys_df := changes_df.where("may_have_older").select("patient_ref")
    ).isEmpty():
        return changes_df
    moves_df = _events_to_moves(
        read_events(TableStore(changes_df.sparkSession, events_path)), stands=True
    )
    latest_moves_df = (
        lookup_join(moves_df, backfill_keys_df, ["patient_ref"], "left_semi")
        .groupBy("patient_ref")
        .agg(*cols(move="max(move)"))
    )
    backfilled_df = backfill_keys_df.join(
        latest_moves_df, "patient_ref", "left"
    ).select("patient_ref", "move.*")
    return union_all(
        [changes_df.where("NOT may_have_older"), materialize(backfilled_df)]
    )


def _to_board_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        "patient_ref",
        *cols(
            stage=recode("rank", dict(enumerate(STAGES.values(), 1))),
            since="timestamp_micros(since)",
        ),
        "facility",
        "bed_ref",
        *cols(on_board=f"stage != {literal(STAGES[TOPICS.discharge])}"),
    )


def build_bed_queue(stages_df: DataFrame, now: datetime) -> DataFrame:
    """Return the patients awaiting an inpatient bed, with their position in their facility's queue as `place`."""
    boarding_df = stages_df.where(f"stage = {literal(STAGES[TOPICS.admit_decision])}")
    return with_row_number(
        boarding_df, ["facility"], ["since", "patient_ref"], "place"
    ).select(
        "facility",
        "place",
        "patient_ref",
        "since",
        *cols(waiting_minutes=elapsed("since", literal(now), MINUTE)),
    )


def build_board_cards(stages_df: DataFrame, now: datetime) -> Output:
    """Build one `ed.board.card` insight per patient on the board, valid until the next card replaces it."""
    return build_insight_documents(
        stages_df.where("on_board"),
        "ed.board.card",
        about=["patient_ref"],
        valid_from="since",
        valid_until="timestamp(NULL)",
        inputs_from="since",
        provenance={"logic_id": "'ed.board.card/latest-event'"},
        payload=["stage", "facility", "bed_ref"],
        now=now,
    )
