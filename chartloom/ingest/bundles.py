"""Conversion of patient bundles to localised, timestamped NDJSON."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.documents import (
    RESOURCE,
    Json,
    is_blank,
    parse_valid_json,
    parse_or_fail,
)
from chartloom.functions.splicing import JsonText
from chartloom.functions.sql import cols, evaluate_once, case_when, literal, is_in
from chartloom.functions.times import format_utc
from chartloom.ingest.cities import (
    CITY_SHARES,
    IS_PATIENT_BUNDLE,
    assign_city_round_robin,
)
from chartloom.ingest.resources import DOCUMENT, to_type_folder
from chartloom.operators.ordered import with_row_number
from chartloom.sources.concurrency import get_shuffle_partitions
from chartloom.sources.files import (
    list_files,
    read_bundle_files,
    read_unpacked,
    small_batches,
    trace_lines,
)
from chartloom.sources.filesystem import Folder
from chartloom.sources.layout import text_shards
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, Output, TableStore

_ENTRIES_WITH_RESOURCE = (
    f"filter({DOCUMENT.items('entry')}, entry -> {Json('entry').is_object('resource')})"
)


@dataclass(frozen=True)
class Locale:
    """Address settings applied to patient bundles during conversion."""

    city_shares: Mapping[str, int] = field(default_factory=CITY_SHARES.copy)
    state: str = "British Columbia"
    country: str = "CA"
    postal_prefix: str = "V5"
    seed: int = 0

    def postal_code(self, key: str) -> str:
        """Build a deterministic postal code: the prefix, then a digit, a letter and a digit hashed from `key`."""
        digit, letter, last = (
            f"pmod(xxhash64({self.seed}L, {key}, {n}), {size})"
            for n, size in enumerate((9, 26, 9))
        )
        return f"concat({literal(self.postal_prefix)}, 1 + {digit}, char(ascii('A') + {letter}), 1 + {last})"


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's expected `line_count`, and a `skip_reason` if it cannot be converted."""
    reason = case_when(
        [
            ("file_path = file_name", "'not in a run folder'"),
            (f"NOT {IS_PATIENT_BUNDLE}", "'not a patient bundle'"),
            (is_blank("file_text"), "'empty'"),
            ("document IS NULL", "'not JSON'"),
            (f"NOT {DOCUMENT.is_object()}", "'not a JSON object'"),
        ]
    )
    parsed = evaluate_once(
        files, document=f"IF({IS_PATIENT_BUNDLE}, {parse_or_fail('file_text')}, NULL)"
    )
    line_count = f"coalesce(array_size({_ENTRIES_WITH_RESOURCE}), 1)"
    return parsed.select(
        "file_path", "run_id", *cols(skip_reason=reason, line_count=line_count)
    )


def index_bundles(valid_files: DataFrame, bundles_per_shard: int) -> DataFrame:
    """Number the bundles in each run and assign each an NDJSON shard and a line offset within it."""
    return (
        with_row_number(valid_files, ["run_id"], ["file_path"], "bundle_no")
        .selectExpr("*", f"(bundle_no - 1) div {bundles_per_shard} AS shard")
        .repartition(get_shuffle_partitions(valid_files), "run_id", "shard")
        .selectExpr(
            "*",
            "sum(line_count) OVER (PARTITION BY run_id, shard ORDER BY bundle_no) - line_count AS lines_before",
        )
    )


def patch_resource(
    resource: JsonText, generated: str, overrides: Mapping[str, str]
) -> str:
    """Set a resource's `meta.generated` if it is missing, and apply `overrides` to its addresses.

    `generated` and the override values must be JSON-encoded. All other content is preserved verbatim.
    """
    meta = resource["meta"] or JsonText("{}")
    address = resource["address"]
    changes = {}
    if meta.is_object and not meta["generated"]:
        changes["meta"] = meta.with_values({"generated": generated})
    if address.is_object:
        changes["address"] = address.with_values(overrides)
    elif address.is_list:
        patched = {
            i: item.with_values(overrides)
            for i, item in enumerate(address.items())
            if item.is_object
        }
        changes["address"] = address.with_values(patched)
    return resource.with_values(changes)


def explode_bundles(bundles: DataFrame, now: datetime, locale: Locale) -> DataFrame:
    """Explode valid, numbered bundles into one patched `line` per resource, with its `line_no` and resource_type.

    A document without an entry list becomes a single line and is not patched.
    """
    to_json = json.JSONEncoder(ensure_ascii=False).encode
    generated = to_json(format_utc(now))

    def split_bundle(
        text: str, city: str, postal_code: str
    ) -> list[tuple[str | None, str]]:
        document = JsonText.compacted(text)
        if not (entries := document["entry"]).is_list:
            return [(_get_staging_type(document), document.text)]
        fields = {
            "city": city,
            "state": locale.state,
            "country": locale.country,
            "postalCode": postal_code,
        }
        overrides = {name: to_json(value) for name, value in fields.items()}
        resources = (entry["resource"] for entry in entries.items())
        return [
            (_get_staging_type(r), patch_resource(r, generated, overrides))
            for r in resources
            if r.is_object
        ]

    def split_bundle_batch(
        texts: pa.Array, cities: pa.Array, postal_codes: pa.Array
    ) -> pa.Array:
        lines = map(
            split_bundle,
            texts.to_pylist(),
            cities.to_pylist(),
            postal_codes.to_pylist(),
        )
        return pa.array(
            lines, pa.list_(pa.struct({"type_name": pa.string(), "line": pa.string()}))
        )

    other_cols = [column for column in bundles.columns if column != "file_text"]
    lines = F.arrow_udf(
        split_bundle_batch, "array<struct<type_name string, line string>>"
    )(
        "file_text",
        F.expr(assign_city_round_robin("bundle_no", locale.city_shares)),
        F.expr(locale.postal_code("file_path")),
    )
    return bundles.select(
        *other_cols, F.posexplode(lines).alias("entry_index", "entry")
    ).select(
        *other_cols,
        *cols(
            line_no="entry_index + 1",
            resource_type=to_type_folder("entry.type_name"),
            line="entry.line",
        ),
    )


def _get_staging_type(resource: JsonText) -> str | None:
    """Return the resource type used to partition staging, or None if it is missing, empty or non-ASCII."""
    if (type_name := resource["resourceType"].string) is None:
        type_name = resource["raw"]["resourceType"].string
    return type_name if type_name and type_name.isascii() else None


def convert_runs(
    commit: Commit,
    bundles_dir: str,
    runs: Sequence[str],
    now: datetime,
    locale: Locale = Locale(),
    stage: bool = False,
    bundles_per_shard: int = 200,
) -> None:
    """Append the given runs' bundles to `ndjson` and `bundle_index`, and record other files in `skipped_files`.

    To avoid a small file per patient, each NDJSON shard concatenates many bundles, each in entry order.
    The index maps a line back to its source bundle. Each shard's task reads its own bundles, so no text
    is shuffled. If `stage` is set, the same lines are also appended to `staging`.
    """
    files = read_bundle_files(
        bundles_dir, list_files(commit.store.spark, bundles_dir, runs)
    )
    inspected = materialize(inspect_files(files))
    index = materialize(
        index_bundles(
            inspected.where("skip_reason IS NULL").drop("skip_reason"),
            bundles_per_shard,
        )
    )
    bundles = read_unpacked(bundles_dir, index.drop("line_count", "lines_before")).drop(
        "file_name"
    )
    lines = explode_bundles(bundles, now, locale)
    if stage:
        lines = materialize(lines)
        staged = lines.selectExpr(
            "run_id",
            "file_path",
            "bundle_no",
            "line_no",
            "line AS raw",
            "resource_type",
        )
        commit.append("staging", Output(staged, ["resource_type"]))
    commit.append(
        "ndjson",
        text_shards(lines, "line", ["run_id", "shard"], ["bundle_no", "line_no"]),
    )
    commit.append("bundle_index", index)
    commit.append(
        "skipped_files",
        inspected.where("skip_reason IS NOT NULL").drop("line_count").hint("rebalance"),
    )


def convert_new_runs(
    store: TableStore,
    bundles_dir: str,
    now: datetime,
    locale: Locale = Locale(),
    stage: bool = False,
) -> list[str]:
    """Convert unprocessed run folders, which must be complete, and return the IDs of all runs."""
    runs = Folder(store.spark, bundles_dir).names(hidden=True)
    if not runs:
        raise FileNotFoundError(f"no run folders in {bundles_dir}")
    if new_runs := [run for run in runs if not store.applied(f"convert:{run}")]:
        steps = ("convert", "stage") if stage else ("convert",)
        with small_batches(store.spark), store.commit(
            *(f"{step}:{run}" for step in steps for run in new_runs)
        ) as commit:
            convert_runs(commit, bundles_dir, new_runs, now, locale, stage)
    return runs


def read_converted_lines(store: TableStore, runs: Sequence[str]) -> DataFrame:
    """Read the given runs' NDJSON as run_id, the source bundle's file_path and bundle_no, line_no and line_bytes."""
    lines, index = (
        store.read(name).where(is_in("run_id", runs))
        for name in ("ndjson", "bundle_index")
    )
    return trace_lines(lines, index, ["run_id", "shard"]).selectExpr(
        "run_id",
        "file_path",
        "bundle_no",
        "int(line_no) AS line_no",
        "binary(value) AS line_bytes",
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Extract the fields set by conversion from each line, for verifying a run."""
    address = Json("address")
    parsed = evaluate_once(
        lines,
        resource=parse_valid_json("line_bytes"),
        address=f"coalesce({RESOURCE.value('address[0]')}, {RESOURCE.value('address')})",
    )
    return parsed.select(
        "file_path",
        "line_no",
        "bundle_no",
        *cols(
            resource_type=RESOURCE.text("resourceType"),
            resource_id=RESOURCE.text("id"),
            generated=RESOURCE.text("meta.generated"),
            city=address.text("city"),
            state=address.text("state"),
            postal_code=address.text("postalCode"),
        ),
    )
