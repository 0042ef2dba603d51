"""Dry-run validation that reports what a load would reject."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.documents import (
    RESOURCE,
    OVERSIZED_JSON_REASON,
    Json,
    is_blank,
    is_oversized,
    parse_or_fail,
    parse_strict,
)
from chartloom.functions.sql import (
    cols,
    evaluate_once,
    case_when,
    literal,
    is_in,
    record,
)
from chartloom.ingest.resources import DOCUMENT
from chartloom.operators.ordered import top_per_key
from chartloom.sources.scratch import materialize

SAMPLE_BYTES = 200

# Maps each load report column to the resource type it counts.
_COUNTED_TYPES = {
    "patients": "Patient",
    "organizations": "Organization",
    "practitioners": "Practitioner",
}


@dataclass(frozen=True)
class NdjsonValidationResult:
    """`files` has one summary row per file, and `errors` has the first invalid lines of each file."""

    files: DataFrame
    errors: DataFrame


def _json_error_reason(content: str, must_fit: bool = False) -> str:
    """Return the reason `content` is invalid JSON, or null if valid. Expects its strict parse in `document`."""
    return case_when(
        [
            ("document IS NOT NULL", "NULL"),
            (
                is_oversized(content),
                literal(OVERSIZED_JSON_REASON if must_fit else None),
            ),
            (is_blank(content), "'empty'"),
            (f"NOT is_valid_utf8(string({content}))", "'not valid UTF-8'"),
            (
                f"try_parse_json(string({content})) IS NOT NULL",
                "'text after the JSON value'",
            ),
        ],
        otherwise="'malformed JSON'",
    )


def validate_ndjson(
    lines: DataFrame, max_errors: int = 5, must_fit: bool = False
) -> NdjsonValidationResult:
    """Validate that each non-blank line is exactly one UTF-8 JSON value, within Spark's limits if `must_fit` is set."""
    # String functions would misread invalid UTF-8, so strip the line ending from the hex encoding instead.
    stripped_line = "unhex(regexp_replace(hex(line_bytes), '(?:0[DA])+$', ''))"
    sample = f"IF(problem IS NULL, NULL, substring({stripped_line}, 1, {SAMPLE_BYTES}))"
    line_results = materialize(
        evaluate_once(lines, document=parse_strict("line_bytes")).select(
            "file_path",
            "line_no",
            *cols(
                checked=f"NOT {is_blank('line_bytes')}",
                problem=f"IF(checked, {_json_error_reason('line_bytes', must_fit)}, NULL)",
                sample=sample,
            ),
        )
    )
    errors = top_per_key(
        line_results.where("problem IS NOT NULL").drop("checked"),
        ["file_path"],
        ["line_no"],
        max_errors,
    )
    error_summary = errors.groupBy("file_path").agg(
        *cols(
            first_bad_lines="array_join(sort_array(collect_list(line_no)), ',')",
            first_sample="lower(hex(min_by(sample, line_no)))",
        )
    )
    counts = line_results.groupBy("file_path").agg(
        *cols(
            checked_lines="count_if(checked)",
            bad_lines="count(problem)",
            valid="count(problem) = 0",
        )
    )
    return NdjsonValidationResult(
        counts.join(error_summary, "file_path", "left"), errors
    )


def build_load_report(files: DataFrame, max_errors: int = 20) -> DataFrame:
    """Summarise each run: `.json` files that would load or fail, distinct resource counts, and the first `errors`."""
    entries = f"transform({DOCUMENT.items('entry')}, entry -> {Json('entry').value('resource')})"
    resource_key = record(type=RESOURCE.text("resourceType"), id=RESOURCE.text("id"))
    resource_keys = (
        f"transform(coalesce({entries}, array(document)), resource -> {resource_key})"
    )
    is_json_file = "endswith(file_name, '.json')"
    file_results = materialize(
        evaluate_once(
            files, document=f"IF({is_json_file}, {parse_or_fail('file_text')}, NULL)"
        ).select(
            "run_id",
            "file_path",
            "file_name",
            *cols(
                is_requested=is_json_file,
                reason=f"IF(is_requested, {_json_error_reason('file_text')}, NULL)",
                parties=f"filter({resource_keys}, party -> {is_in('party.type', _COUNTED_TYPES.values())})",
            ),
        )
    )
    file_counts = file_results.groupBy("run_id").agg(
        *cols(
            requested="count_if(is_requested)",
            loaded="count_if(is_requested) - count(reason)",
            failed="count(reason)",
        )
    )
    resource_counts = (
        file_results.selectExpr("run_id", "inline_outer(parties)")
        .distinct()
        .groupBy("run_id")
        .agg(
            *cols(
                **{
                    name: f"count(id) FILTER (WHERE type = '{kind}')"
                    for name, kind in _COUNTED_TYPES.items()
                }
            )
        )
    )
    errors = (
        top_per_key(
            file_results.where("reason IS NOT NULL"),
            ["run_id"],
            ["file_path"],
            max_errors,
        )
        .groupBy("run_id")
        .agg(
            *cols(
                errors="sort_array(collect_list(struct(file_path, file_name, reason)))"
            )
        )
    )
    return file_counts.join(resource_counts, "run_id").join(errors, "run_id", "left")
