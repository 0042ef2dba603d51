"""Plain Python helpers for strict JSON parsing and reading staged resources."""

import json
import re
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from decimal import Decimal

from tests.support.tables import read_rows

NOT_JSON = object()
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


def parse(content: str | bytes | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            content.decode() if isinstance(content, bytes) else content,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return NOT_JSON


def get_path(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value, *path) -> str | None:
    field_value = get_path(value, *path)
    return field_value if isinstance(field_value, str) else None


def number(value, *path) -> float | None:
    field_value = get_path(value, *path)
    return float(field_value) if type(field_value) in (int, float) else None


def get_decimal(value, *path) -> Decimal | None:
    return (
        None if number(value, *path) is None else Decimal(repr(get_path(value, *path)))
    )


def items(value, *path) -> list:
    field_value = get_path(value, *path)
    return field_value if isinstance(field_value, list) else []


def instant(value, *path) -> datetime | None:
    timestamp_str = text(value, *path) or ""
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
        timestamp_str,
        re.ASCII,
    ):
        return None
    try:
        return datetime.fromisoformat(timestamp_str).astimezone(UTC)
    except ValueError:
        return None


def code(value, *path) -> str | None:
    return text(value, *path, "coding", 0, "code")


def display(value, *path) -> str | None:
    return text(value, *path, "coding", 0, "display")


def bare_id(value, *path) -> str | None:
    reference = text(value, *path, "reference")
    return None if reference is None else re.split("[/:|]", reference)[-1]


def first(values: Iterable, predicate: Callable):
    return next((value for value in values if predicate(value)), None)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def unwrap(document):
    resource = (
        document
        if text(document, "resourceType") is not None
        else get_path(document, "raw")
    )
    return resource if text(resource, "resourceType") is not None else None


def is_loadable(line: dict) -> bool:
    return line["file_path"].endswith(".ndjson") and not line["file_path"].endswith(
        "-wrapped.ndjson"
    )


def versions(lines: Iterable[dict]) -> list[tuple[dict, dict]]:
    """Return (resource, line) pairs sorted from the oldest version to the newest."""
    pairs = [
        (resource, line)
        for line in lines
        if is_loadable(line) and (resource := unwrap(parse(line["line_bytes"])))
    ]
    return sorted(
        pairs,
        key=lambda pair: (
            instant(pair[0], "meta", "generated") or MIN_TIMESTAMP,
            pair[1]["line_bytes"],
        ),
    )


def current(lines: Iterable[dict]) -> dict[tuple[str, str], dict]:
    return {
        (resource["resourceType"], resource["id"]): resource
        for resource, _ in versions(lines)
        if text(resource, "id") is not None
    }


def read_current_resources(extract_dir: str) -> dict[tuple[str, str], dict]:
    return current(read_rows(extract_dir, "ndjson_lines"))
