"""Ingest bundle files, store every version of every resource, and publish each change to business topics.

Files are recorded in the ledger in the same commit as their versions and messages, so loading a bundle is
atomic and idempotent.
"""

import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.events.envelopes import Publisher, build_envelope_json, with_event_fields
from chartloom.events.routing import (
    CREATE,
    TOPICS,
    UPDATE,
    Topics,
    build_topic_expr,
    with_routing_fields,
)
from chartloom.functions.documents import (
    ITEM,
    JSON_STRING,
    parse_valid_json,
    parse_or_fail,
)
from chartloom.functions.splicing import JsonText
from chartloom.functions.sql import cols, evaluate_once, case_when, literal, record
from chartloom.ingest.arrivals import LEDGER_TABLES, Arrivals
from chartloom.ingest.resources import DOCUMENT
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordered import with_row_number
from chartloom.sources.buckets import BucketedTable
from chartloom.sources.compaction import compact_if_due
from chartloom.sources.files import read_bundle_files, small_batches
from chartloom.sources.layout import clustered_parquet
from chartloom.sources.scratch import materialize
from chartloom.sources.store import TableStore

_RESOURCE_KEYS = ["resource_type", "resource_id"]
_LINEAGE_COLUMNS = ["run_id", "file_path", "entry_no"]
_RESOURCE_REFERENCE_SQL = "concat(resource_type, '/', resource_id)"

LATEST_VERSIONS = BucketedTable(
    "latest_versions", _RESOURCE_KEYS, found_by=_RESOURCE_KEYS, best_first=["held DESC"]
)

# In compact JSON this matches only an object key, since quotes inside strings are escaped.
# Any letter of the key may also be written as a Unicode escape.
_REFERENCE_KEY = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "reference"
)
_REFERENCE = re.compile(rf'([{{,]"{_REFERENCE_KEY}":)({JSON_STRING})')


def load_bundles(
    store: TableStore,
    bundles_dir: str,
    now: datetime,
    topics: Topics = TOPICS,
    publisher: Publisher = Publisher(),
) -> None:
    """Append the new files' resources to `versions`, their notifications to `changes` and envelopes to `topics`.

    `loaded_files` records every file with its `rejection` reason, if any, and `skipped_entries` records invalid
    entries. `latest_versions` indexes the version numbers, so that a load looks up only its incoming resources.
    """
    arrivals = Arrivals.find(store, bundles_dir)
    if not arrivals.are_due(store):
        return
    with small_batches(store.spark):
        entries = materialize(
            _explode_entries(read_bundle_files(bundles_dir, arrivals.files))
        )
    with store.commit() as commit:
        arrivals.record(commit, entries.select("file_path", "rejection").distinct())
        skipped = entries.where("skip_reason IS NOT NULL").select(
            "file_path", "entry_no", "skip_reason"
        )
        commit.append("skipped_entries", skipped.hint("rebalance"))

        accepted = entries.where("entry_no IS NOT NULL AND skip_reason IS NULL").drop(
            "rejection", "skip_reason"
        )
        parsed = evaluate_once(
            _assign_versions(store, accepted),
            resource=parse_valid_json("resource_json"),
        )
        routed = evaluate_once(
            with_routing_fields(parsed), topic=build_topic_expr("action", topics)
        )
        event_cols = [
            "resource_json",
            "version_no",
            "action",
            "patient_ref",
            "topic",
            "occurred_at",
            "published_at",
        ]
        events = with_event_fields(routed, now).selectExpr(
            *_LINEAGE_COLUMNS,
            *_RESOURCE_KEYS,
            *event_cols,
            "IF(topic IS NULL, NULL, event_id) AS event_id",
        )
        commit.append("versions", events)

        new_versions = commit.written("versions")
        LATEST_VERSIONS.append(
            commit,
            new_versions.groupBy(_RESOURCE_KEYS).agg(*cols(held="max(version_no)")),
        )
        notification_json = (
            f"to_json({record(name=_RESOURCE_REFERENCE_SQL, action='action')})"
        )
        commit.append(
            "changes",
            new_versions.select(
                *_LINEAGE_COLUMNS, "version_no", *cols(body=notification_json)
            ),
        )
        envelopes = new_versions.where("topic IS NOT NULL").select(
            *_LINEAGE_COLUMNS,
            "topic",
            *cols(
                origin=literal(publisher.origin),
                value=build_envelope_json(publisher, resource_json="resource_json"),
            ),
        )
        commit.append(
            "topics", clustered_parquet(envelopes, ["topic"], _LINEAGE_COLUMNS)
        )
    compact_if_due(store, [*LEDGER_TABLES, LATEST_VERSIONS], store.version)


def _explode_entries(files: DataFrame) -> DataFrame:
    """Explode bundle files into one row per entry, with references resolved.

    A rejected or empty bundle yields a single row with a null entry_no.
    """
    rejection = case_when(
        [
            ("NOT endswith(file_name, '.json')", "'not a .json file'"),
            ("document IS NULL", "'not JSON'"),
            (f"NOT {DOCUMENT.text('resourceType')} <=> 'Bundle'", "'not a Bundle'"),
            (
                f"({DOCUMENT.text('type')} IN ('transaction', 'batch')) IS NOT TRUE",
                "'not a transaction or batch'",
            ),
        ]
    )
    entry_struct = record(
        resource_type=ITEM.text("resource.resourceType"),
        resource_id=ITEM.text("resource.id"),
    )
    parsed = evaluate_once(
        files,
        document=f"IF(endswith(file_name, '.json'), {parse_or_fail('file_text')}, NULL)",
        rejection=rejection,
        items=f"IF(rejection IS NULL, {DOCUMENT.items('entry')}, NULL)",
        entries=f"transform(items, item -> {entry_struct})",
    )
    resolved = F.arrow_udf(_resolve_references, "array<string>")(
        F.expr("IF(items IS NULL, NULL, file_text)")
    )
    skip_reason = case_when(
        [
            ("entry IS NULL", "NULL"),
            ("entry.entries.resource_type IS NULL", "'no resourceType'"),
            ("entry.entries.resource_id IS NULL", "'no id'"),
        ]
    )
    return (
        parsed.select(
            "run_id",
            "file_path",
            "rejection",
            "entries",
            resolved.alias("resource_json"),
        )
        .selectExpr(
            "*",
            "posexplode_outer(arrays_zip(entries, resource_json)) AS (entry_index, entry)",
        )
        .select(
            "run_id",
            "file_path",
            "rejection",
            *(f"entry.entries.{name}" for name in _RESOURCE_KEYS),
            "entry.resource_json",
            *cols(entry_no="entry_index + 1", skip_reason=skip_reason),
        )
    )


def _resolve_references(bundles: pa.Array) -> pa.Array:
    """Return each entry's original resource JSON, with references to other entries rewritten as `Type/id`."""

    def resolve_bundle(bundle: str) -> list[str]:
        entries = JsonText.compacted(bundle)["entry"].items()
        resources = [entry["resource"] for entry in entries]
        refs_by_url = {}
        for entry, resource in zip(entries, resources):
            resource_type = resource["resourceType"]
            resource_id = resource["id"]
            if None not in (resource_type.string, resource_id.string):
                refs_by_url.setdefault(
                    entry["fullUrl"].string,
                    f"{resource_type.text[:-1]}/{resource_id.text[1:]}",
                )

        def replace_reference(match: re.Match) -> str:
            return match[1] + refs_by_url.get(JsonText(match[2]).string, match[2])

        return [
            _REFERENCE.sub(replace_reference, resource.text) for resource in resources
        ]

    return pa.array(
        [bundle and resolve_bundle(bundle) for bundle in bundles.to_pylist()],
        pa.list_(pa.string()),
    )


def _assign_versions(store: TableStore, accepted: DataFrame) -> DataFrame:
    """Add `version_no`, continuing from the latest stored version, and the create or update `action`."""
    df = with_row_number(accepted, _RESOURCE_KEYS, _LINEAGE_COLUMNS, "version_no")
    if store.has("versions"):
        latest = (
            LATEST_VERSIONS.find(store, accepted)
            .groupBy(_RESOURCE_KEYS)
            .agg(*cols(held="max(held)"))
        )
        df = lookup_join(df, latest, _RESOURCE_KEYS).withColumn(
            "version_no", F.expr("version_no + coalesce(held, 0)")
        )
    return df.selectExpr("*", f"IF(version_no = 1, '{CREATE}', '{UPDATE}') AS action")
