"""Extraction of FHIR resources from NDJSON lines, and deduplication to the latest version of each."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chartloom.functions.documents import (
    ITEM,
    RESOURCE,
    Json,
    to_json_text,
    may_contain_strings,
    parse_valid_json,
    parse_or_fail,
    strip_whitespace,
)
from chartloom.functions.sql import cols, evaluate_once, is_in, record
from chartloom.operators.newest import LOCATOR_COLUMNS, get_latest_by_locator
from chartloom.operators.ordered import top_per_key
from chartloom.sources.store import Output, open_store

# Files ending in "-wrapped.ndjson" are loader-generated copies of other files and would produce duplicate rows.
IS_LOADABLE = (
    "(endswith(file_path, '.ndjson') AND NOT endswith(file_path, '-wrapped.ndjson'))"
)

NEWEST_FIRST = ("generated_ts DESC NULLS LAST", "line_bytes DESC")

DOCUMENT = Json("document")

# Builds the expression that parses a line. Callers that report oversized JSON can skip it with `parse_strict`.
Parser = Callable[[str], str]

# An object without a resourceType is treated as a loader envelope, with the resource under the "raw" key.
UNWRAPPED = f"IF({DOCUMENT.is_text('resourceType')}, document, {DOCUMENT.value('raw')})"


def to_type_folder(resource_type: str) -> str:
    """Map a resource type to a partition folder name, falling back to `other` for malformed type names."""
    return rf"coalesce(regexp_substr({resource_type}, '^[A-Za-z]{{1,64}}\\z'), 'other')"


# The staging partition for a parsed `document`.
STAGING_FOLDER = to_type_folder(Json(UNWRAPPED).text("resourceType"))


def parse_resource_versions(
    lines: DataFrame, types: Sequence[str] = (), parse: Parser = parse_or_fail
) -> DataFrame:
    """Parse `line_bytes` and keep the lines that contain a resource, optionally filtered by `types`.

    Adds the parsed and unwrapped `resource`, resource_json, resource_type, resource_id and generated_ts.
    """
    if types:
        lines = lines.where(may_contain_strings("line_bytes", types))
    parsed = evaluate_once(lines, document=parse("line_bytes"), resource=UNWRAPPED)
    return parsed.select(
        *lines.columns,
        "resource",
        *cols(
            resource_json=_get_original_json("resource"),
            resource_type=RESOURCE.text("resourceType"),
            resource_id=RESOURCE.text("id"),
            generated_ts=RESOURCE.instant("meta.generated"),
        ),
    ).where(is_in("resource_type", types) if types else "resource_type IS NOT NULL")


def parse_staged_versions(lines: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Apply `parse_resource_versions` to lines from files that are eligible for staging."""
    return parse_resource_versions(lines.where(IS_LOADABLE), types)


def get_latest_lines(versions: DataFrame) -> DataFrame:
    """Return the latest line per resource_type and resource_id. Shuffles the raw text, not the parsed variant."""
    versions_with_id = versions.where("resource_id IS NOT NULL")
    latest = top_per_key(
        versions_with_id, ["resource_type", "resource_id"], NEWEST_FIRST
    )
    return latest.select("resource_type", "resource_id", "line_bytes")


def materialize_latest_by_type(versions: DataFrame, types: Sequence[str]) -> DataFrame:
    """Write `get_latest_lines` for `types` to a scratch table, so that staging is scanned and deduplicated once.

    Each flat table then reads only the partitions of its own resource types.
    """
    latest = get_latest_lines(versions.where(is_in("resource_type", types)))
    return open_store(versions.sparkSession, None, "current").replace(
        "lines", Output(latest, ["resource_type"])
    )


def parse_lines(lines: DataFrame, output_col: str = "resource") -> DataFrame:
    """Replace `line_bytes`, which must be null or a valid resource, with the unwrapped variant.

    `<output_col>_json` holds its JSON text, preserved verbatim unless it had to be unwrapped.
    """
    parsed = evaluate_once(
        lines, document=parse_valid_json("line_bytes"), **{output_col: UNWRAPPED}
    )
    return parsed.selectExpr(
        "* EXCEPT (line_bytes, document)",
        f"{_get_original_json(output_col)} AS {output_col}_json",
    )


def _get_original_json(unwrapped: str) -> str:
    return f"IF({DOCUMENT.is_text('resourceType')}, {strip_whitespace('line_bytes')}, {to_json_text(unwrapped)})"


def get_latest_resources(lines: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each resource: resource_type, resource_id, the parsed `resource` and resource_json.

    If `LOCATOR_COLUMNS` are present, lines are shuffled only when their bytes are needed as a tiebreaker.
    """
    if not LOCATOR_COLUMNS.keys() <= set(lines.columns):
        return parse_lines(get_latest_lines(parse_staged_versions(lines, types)))

    def parse_versions_with_id(df: DataFrame) -> DataFrame:
        return parse_staged_versions(df, types).where("resource_id IS NOT NULL")

    key_cols = ["resource_type", "resource_id"]
    latest = get_latest_by_locator(
        lines, parse_versions_with_id, key_cols, "generated_ts", "line_bytes"
    )
    return latest.select(*key_cols, "resource", "resource_json")


def extract_resources(lines: DataFrame, parse: Parser = parse_or_fail) -> DataFrame:
    """Extract resources from lines that mix bundles, standalone resources and invalid records.

    Bundle entries get their 1-based position as `entry_no`. A top-level object with a type or an id is
    emitted as entry 0, so a Bundle appears alongside its entries. Nothing is unwrapped or deduplicated.
    The other columns of `lines` are preserved.
    """

    def build_struct(resource: Json, text: str) -> str:
        return record(
            resource_type=resource.text("resourceType"),
            resource_id=resource.text("id"),
            resource=text,
        )

    other_cols = [name for name in lines.columns if name != "line_bytes"]
    is_resource = f"{DOCUMENT.has('resourceType')} OR {DOCUMENT.has('id')}"
    entry_resources = f"transform(coalesce({DOCUMENT.items('entry')}, array()), item -> {ITEM.value('resource')})"
    entry_struct = (
        f"IF({ITEM.is_null()}, NULL, {build_struct(ITEM, to_json_text('item'))})"
    )
    return (
        evaluate_once(lines, document=parse("line_bytes"))
        .select(
            *other_cols,
            *cols(
                itself=f"IF({is_resource}, {build_struct(DOCUMENT, strip_whitespace('line_bytes'))}, NULL)",
                entries=f"transform({entry_resources}, item -> {entry_struct})",
            ),
        )
        .selectExpr(
            *other_cols,
            "posexplode(concat(array(itself), entries)) AS (entry_no, found)",
        )
        .where("found IS NOT NULL")
        .select(*other_cols, "entry_no", "found.*")
    )
