"""Validation of raw files in any layout, and extraction of their resources as plain NDJSON."""

from pyspark.sql import DataFrame

from chartloom.functions.documents import (
    ITEM,
    is_oversized,
    remove_line_breaks,
    parse_or_fail,
    parse_strict,
)
from chartloom.functions.sql import cols, evaluate_once, case_when
from chartloom.ingest.checks import validate_ndjson
from chartloom.ingest.resources import DOCUMENT, extract_resources
from chartloom.sources.files import (
    list_files,
    read_lines,
    read_single_values,
    read_whole,
    trace_lines,
)
from chartloom.sources.layout import text_shards
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Commit, TableStore


def classify_files(root: str, files: DataFrame) -> DataFrame:
    """Classify each file's `layout` as a bundle containing resources, any other JSON document, or lines.

    `is_held` is false for line-delimited files and for documents that exceed Spark's depth or size limits.
    """
    has_resources = (
        f"exists({DOCUMENT.items('entry')}, item -> NOT {ITEM.is_null('resource')})"
    )
    fallback_layout = f"IF({is_oversized('file_text')}, 'document', 'lines')"
    layout = case_when(
        [("document IS NULL", fallback_layout), (has_resources, "'bundle'")],
        "'document'",
    )
    parsed = evaluate_once(
        read_single_values(root, files), document=parse_strict("file_text")
    )
    return parsed.select(
        *files.columns, *cols(layout=layout, is_held="document IS NOT NULL")
    )


def extract_folder(commit: Commit, root: str) -> None:
    """Extract a folder, overwriting `resources`, its lineage table `resource_index`, `files` and `errors`.

    Every file under `root` is read, regardless of name. Invalid lines, and JSON that is too deeply nested or large
    to parse, are reported as errors; the rest of the file is still processed.
    """
    files = materialize(classify_files(root, list_files(commit.store.spark, root)))
    lines = read_lines(root, files.where("layout = 'lines'"), numbered=True)
    oversized = _read_as_single_line(
        root, files.where("layout != 'lines' AND NOT is_held")
    )
    validation = validate_ndjson(lines.unionByName(oversized), must_fit=True)
    commit.replace("errors", validation.errors)
    file_results = files.join(validation.files, "file_path", "left").select(
        "file_path",
        "layout",
        *cols(
            checked_lines="coalesce(checked_lines, bigint(layout != 'lines'))",
            bad_lines="coalesce(bad_lines, 0)",
        ),
        "first_bad_lines",
    )
    commit.replace("files", file_results)

    documents = _read_as_single_line(root, files.where("is_held"))
    resources = extract_resources(lines.unionByName(documents), parse_strict).where(
        "layout != 'bundle' OR entry_no > 0"
    )
    sort_cols = ["file_path", "line_no", "entry_no"]
    # Write one shard per Spark partition to avoid shuffling the resource text.
    sharded = materialize(
        resources.selectExpr(*sort_cols, "resource", "spark_partition_id() AS shard")
    )
    commit.replace(
        "resources",
        text_shards(sharded, remove_line_breaks("resource"), ["shard"], sort_cols),
    )
    counts = sharded.groupBy("shard", "file_path").agg(*cols(line_count="count(*)"))
    lines_before = (
        "sum(line_count) OVER (PARTITION BY shard ORDER BY file_path) - line_count"
    )
    commit.replace(
        "resource_index", counts.select("*", *cols(lines_before=lines_before))
    )


def _read_as_single_line(root: str, files: DataFrame) -> DataFrame:
    contents = read_whole(root, files)
    return contents.selectExpr(
        "* EXCEPT (size, file_text)", "1L AS line_no", "binary(file_text) AS line_bytes"
    )


def read_resources_with_lineage(store: TableStore) -> DataFrame:
    """Read each extracted resource as `value`, with its source file_path."""
    return trace_lines(
        store.read("resources"), store.read("resource_index"), ["shard"]
    ).select("file_path", "value")


def build_extraction_report(store: TableStore) -> DataFrame:
    """Report each file's layout and its counts of checked lines, invalid lines, resources and Patients."""
    parsed = evaluate_once(
        read_resources_with_lineage(store), document=parse_or_fail("value")
    )
    resource_counts = parsed.groupBy("file_path").agg(
        *cols(
            resources="count(*)",
            patients=f"count_if({DOCUMENT.text('resourceType')} = 'Patient')",
        )
    )
    return (
        store.read("files")
        .join(resource_counts, "file_path", "left")
        .fillna(0, ["resources", "patients"])
    )
