"""Export each patient's full record as one transaction Bundle file, and build an index from the exported files.

Bundle entries are grouped into blocks: the Patient, each encounter with its related resources, all remaining
resources, and a Provenance. Files are streamed with one line per entry, or per fragment of a large entry, so there is
no limit on file size.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.exchange.bundles import opening, provenance_opening
from chartloom.exchange.directories import IDENTIFIER_SYSTEM
from chartloom.functions.documents import JSON_STRING, Json, parse_valid_json
from chartloom.functions.sql import cols, case_when, literal, record
from chartloom.operators.joins import union_all
from chartloom.operators.ordered import Last, Sum, running
from chartloom.session import settings
from chartloom.sources.concurrency import get_shuffle_partitions
from chartloom.sources.files import number_lines
from chartloom.sources.layout import json_files
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Output

BASE_URL = "https://records.example/fhir/"
# Files above this size are read in splits instead of whole. Both read paths produce the same rows.
WHOLE_FILE_BYTES = 64 * 2**20
# Used to estimate a gzip file's uncompressed size. Above the threshold, a single task streams the file line by line.
_GZIP_EXPANSION_FACTOR = 64
# Spark's default open cost adds 4 MiB per file, which would launch a task for every few patients.
_SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": str(2**18)}

_REFERENCE_PREFIX = '{"reference":"'
_BUNDLE_SORT_COLUMNS = (
    "section",
    "visit_start",
    "visit_id",
    "follows_visit",
    "resource_type",
    "resource_id",
)
_RESOURCE_SORT_COLUMNS = ("part", "list_name", "position")


def bundle_files(
    fragments: DataFrame,
    encounters: DataFrame,
    now: datetime,
    base_url: str = BASE_URL,
    compression: str = "none",
    num_partitions: int | None = None,
) -> Output:
    """Build patient bundles from resource `fragments` with resource_type, resource_id, patient_id and encounter_id.

    A resource is assigned to the block of the encounter it references, provided `encounters` lists that encounter for
    the same patient. Resources with no matching Patient in `fragments` are dropped. References are rewritten as URLs
    under `base_url` that match their target's fullUrl. Providers use conditional references by directory identifier.
    """
    if not re.fullmatch(r"https?://[\w.:~/%-]+/", base_url):
        raise ValueError(f"{base_url!r} is not a plain URL that ends in a slash")
    combined_df = union_all(
        [fragments, encounters.select("patient_id", "encounter_id", "start_ts")]
    )
    sectioned_df = (
        combined_df.repartition(
            num_partitions or get_shuffle_partitions(fragments), "patient_id"
        )
        .select(
            "*",
            *cols(
                visit_start="max(start_ts) OVER (PARTITION BY patient_id, encounter_id)"
            ),
        )
        .select(
            "*",
            *cols(
                is_known="bool_or(resource_type = 'Patient') OVER (PARTITION BY patient_id)"
            ),
        )
        .where("is_known AND text IS NOT NULL")
        .select(
            "*",
            *cols(
                is_patient="resource_type = 'Patient'",
                section="IF(is_patient, 0, IF(visit_start IS NULL, 2, 1))",
                visit_id="IF(visit_start IS NULL, NULL, encounter_id)",
                follows_visit="resource_type != 'Encounter'",
            ),
        )
    )
    patient_dir_expr = (
        r"IF(patient_id RLIKE '^[a-z0-9-]{1,63}\\z', patient_id, sha2(patient_id, 256))"
    )
    lines = sectioned_df.selectExpr(
        *_BUNDLE_SORT_COLUMNS,
        *_RESOURCE_SORT_COLUMNS,
        "left(md5(patient_id), 2) AS shard",
        f"{patient_dir_expr} AS patient",
        f"posexplode(array({', '.join(_build_fragment_lines(now, base_url))})) AS (list_no, line)",
    )
    sort_columns = ["list_no", *_BUNDLE_SORT_COLUMNS, *_RESOURCE_SORT_COLUMNS]
    return json_files(
        lines.where("line IS NOT NULL"), ["shard", "patient"], sort_columns, compression
    )


def read_blocks(
    spark: SparkSession,
    paths: Sequence[str],
    base_url: str = BASE_URL,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Count exported bundle `entries` by patient_id, block_no and resource_type, with each block's encounter_id."""

    def scan(**options: bool) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.{json,json.gz}"
        )
        return reader.load(list(paths), "text", **options)

    is_small = f"_metadata.file_size * IF(_metadata.file_name LIKE '%.gz', {_GZIP_EXPANSION_FACTOR}, 1) <= {whole_file_bytes}"
    file_hash_expr = "unhex(md5(_metadata.file_path)) AS file"
    lines_expr = r"posexplode(split(value, '\n')) AS (line_no, value)"
    small_file_lines = (
        scan(wholetext=True).where(is_small).selectExpr(file_hash_expr, lines_expr)
    )
    large_file_lines = (
        scan().where(f"NOT {is_small}").selectExpr(file_hash_expr, "value")
    )

    # IDs stay JSON-encoded, minus the opening quote, and are only decoded after comparison.
    header_regex = literal(
        rf'"resource":\{{"resourceType":"(\w+)","id":"({JSON_STRING[1:]})'
    )
    encounter_ref_regex = literal(
        rf"\Q{_REFERENCE_PREFIX}{base_url}Encounter/\E({JSON_STRING[1:]})"
    )
    capture_groups = {
        "opened_type": (header_regex, 1),
        "opened_id": (header_regex, 2),
        "named_id": (encounter_ref_regex, 1),
    }
    extract_exprs = {
        name: f"nullif(regexp_extract(value, {regex}, {group}), '')"
        for name, (regex, group) in capture_groups.items()
    }
    extract_exprs["opened_id"] = (
        f"IF(opened_type IN ('Patient', 'Encounter'), {extract_exprs['opened_id']}, NULL)"
    )
    with settings(spark, _SMALL_FILE_READ_CONF):
        parsed_large_file_lines = number_lines(
            large_file_lines.select("file", *cols(**extract_exprs))
        )
        parsed_lines = materialize(
            union_all(
                [
                    small_file_lines.select("file", "line_no", *cols(**extract_exprs)),
                    parsed_large_file_lines,
                ]
            )
        )
    annotated_lines = running(
        parsed_lines.where("opened_type IS NOT NULL OR named_id IS NOT NULL"),
        ["file"],
        ["line_no"],
        entry_no=Sum("int(opened_type IS NOT NULL)"),
        resource_type=Last("opened_type"),
        owner_id=Last("IF(opened_type = 'Patient', opened_id, NULL)"),
        visits=Sum("int(opened_type = 'Encounter')"),
        visit_id=Last("IF(opened_type = 'Encounter', opened_id, NULL)"),
    )
    is_other = "(NOT in_visit AND resource_type NOT IN ('Patient', 'Provenance'))"
    provenance_offset = (
        f"1 + int(bool_or({is_other}) OVER (PARTITION BY owner_id, visits))"
    )
    block_offset = case_when(
        [(is_other, "1"), ("resource_type = 'Provenance'", provenance_offset)],
        otherwise="0",
    )
    return _count_entries(annotated_lines).select(
        *cols(
            patient_id=_decode_json_id("owner_id"),
            block_no=f"1 + visits + {block_offset}",
        ),
        "resource_type",
        *cols(encounter_id=_decode_json_id("IF(in_visit, visit_id, NULL)")),
        "entries",
    )


def _count_entries(lines: DataFrame) -> DataFrame:
    """Count `entries` by preceding encounter, resource type and whether any of an entry's lines marks it `in_visit`.

    An entry can span multiple lines. Each entry maps to one bit of a bitmask, so 64 entries are shuffled as one row.
    """
    group_columns = ["owner_id", "visits", "visit_id", "resource_type"]
    in_visit = "resource_type = 'Encounter' OR (resource_type != 'Provenance' AND named_id = visit_id)"
    entry_bit = "shiftleft(1L, int(entry_no % 64))"
    return (
        lines.groupBy(*group_columns, *cols(mask_no="entry_no div 64"))
        .agg(
            *cols(
                seen=f"bit_count(bit_or({entry_bit}))",
                inside=f"bit_count(bit_or(IF({in_visit}, {entry_bit}, 0L)))",
            )
        )
        .selectExpr(
            *group_columns,
            "stack(2, true, inside, false, seen - inside) AS (in_visit, entries)",
        )
        .where("entries > 0")
        .repartition("owner_id", "visits")
        .groupBy(*group_columns, "in_visit")
        .agg(*cols(entries="sum(entries)"))
    )


def _build_fragment_lines(now: datetime, base_url: str) -> list[str]:
    """Build SQL for a fragment's line in each file section: entries, Provenance header, Provenance targets, footer."""

    def build_url(resource_type: str, resource_id: str) -> str:
        return f"concat({literal(base_url)}, {resource_type}, '/', {resource_id})"

    def build_entry_prefix(resource_type: str, resource_id: str) -> str:
        request = record(method="'POST'", url=resource_type)
        return opening(
            "resource", fullUrl=build_url(resource_type, resource_id), request=request
        )

    rewritten_text = f"replace(text, {literal(_REFERENCE_PREFIX)}, {literal(_REFERENCE_PREFIX + base_url)})"
    for provider_type in ("Organization", "Practitioner"):
        absolute_ref = f"{_REFERENCE_PREFIX}{base_url}{provider_type}/"
        conditional_ref = (
            f"{_REFERENCE_PREFIX}{provider_type}?identifier={IDENTIFIER_SYSTEM}|"
        )
        rewritten_text = f"replace({rewritten_text}, {literal(absolute_ref)}, {literal(conditional_ref)})"
    line_prefix = f"""IF(is_patient, {opening("entry", resourceType="'Bundle'", type="'transaction'")} || '[', ',')"""
    resource_key = ("resource_type", "resource_id")
    provenance_key = ("'Provenance'", "concat('provenance-', patient_id)")
    return [
        f"concat(IF(part = 0, {line_prefix} || {build_entry_prefix(*resource_key)}, ''), {rewritten_text}, IF(is_last, '}}', ''))",
        f"IF(is_patient, concat(',', {build_entry_prefix(*provenance_key)}, {provenance_opening(provenance_key[1], now)}), NULL)",
        f"IF(part = 0, concat(IF(is_patient, '', ','), to_json({record(reference=build_url(*resource_key))})), NULL)",
        "IF(is_patient, ']}}]}', NULL)",
    ]


def _decode_json_id(encoded_id: str) -> str:
    return Json(parse_valid_json(f"""concat('"', {encoded_id})""")).text()
