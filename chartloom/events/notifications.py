"""Decode and route change notifications. Malformed input never raises an exception."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartloom.events.routing import (
    TOPICS,
    Topics,
    build_topic_expr,
    with_routing_fields,
)
from chartloom.functions.documents import (
    RESOURCE,
    OVERSIZED_JSON_REASON,
    Json,
    is_oversized,
    parse_strict,
)
from chartloom.functions.sql import cols, evaluate_once, case_when, literal
from chartloom.ingest.resources import get_latest_lines, parse_lines
from chartloom.operators.joins import broadcast_if_few, lookup_join
from chartloom.sources.scratch import materialize

# A payload with all of these keys is an already published envelope; routing it again would create a loop.
_ENVELOPE_KEYS = ("event_id", "topic", "resource_type", "resource", "provenance")

# Stored `parse_resource_versions` output: a DataFrame, or a lookup function taking resource_type and resource_id rows.
VersionSource = DataFrame | Callable[[DataFrame], DataFrame]

_BODY = Json("parsed_body")
_PAYLOAD = Json("payload")
_IS_ENVELOPE = " AND ".join(map(_PAYLOAD.has, _ENVELOPE_KEYS))


def decode(messages: DataFrame, accept_bare_names: bool = False) -> DataFrame:
    """Decode each `body`, which is either a push message with base64 data or a raw payload.

    Adds `failure`, `is_echo`, `action`, and either `names_resource` with the type and ID to fetch or
    the inline resource as `enclosed`. With `accept_bare_names`, data may be a plain path ending in `/Type/id`.
    """
    payload_expr = parse_strict("data")
    if accept_bare_names:
        path = r"regexp_substr(string(data), '^[\\w.:/-]+/\\w+/[\\w.-]+\\z')"
        payload_expr = f"coalesce({payload_expr}, IF({path} IS NULL, NULL, to_variant_object(map('name', {path}))))"
    parsed_df = evaluate_once(messages, parsed_body=parse_strict("body")).select(
        "*",
        *cols(
            is_push=_BODY.is_object("message"),
            data=f"try_to_binary({_BODY.text('message.data')}, 'base64')",
        ),
    )
    resource_text = _PAYLOAD.text("resource")
    parsed_df = evaluate_once(
        parsed_df,
        payload=f"IF(is_push, {payload_expr}, parsed_body)",
        enclosed_text=f"IF({_IS_ENVELOPE} OR {_PAYLOAD.has('name')}, NULL, {resource_text})",
        enclosed=case_when(
            [("enclosed_text IS NOT NULL", parse_strict("enclosed_text"))],
            otherwise=f"coalesce({_PAYLOAD.value('resource')}, payload)",
        ),
    )
    raw_text_by_column = {
        "parsed_body": "body",
        "payload": "string(data)",
        "enclosed": "enclosed_text",
    }
    unparsed_text = case_when(
        (f"{column} IS NULL", raw_text)
        for column, raw_text in raw_text_by_column.items()
    )
    name_parts = f"split({_PAYLOAD.text('name')}, '/')"
    return parsed_df.select("*", *cols(unparsed=unparsed_text)).select(
        *messages.columns,
        "enclosed",
        *cols(
            failure=case_when(
                [
                    (is_oversized("unparsed"), literal(OVERSIZED_JSON_REASON)),
                    ("parsed_body IS NULL", "'invalid json'"),
                    (f"is_push AND NOT {_BODY.has('message.data')}", "'missing data'"),
                    ("payload IS NULL", "'decode failed'"),
                    (f"NOT {_PAYLOAD.is_object()}", "'not an object'"),
                ]
            ),
            is_echo=_IS_ENVELOPE,
            action=f"coalesce({_BODY.filled_text('message.attributes.action')}, {_PAYLOAD.text('action')})",
            names_resource=_PAYLOAD.has("name"),
            named_type=f"try_element_at({name_parts}, -2)",
            # Give messages without a resource reference distinct join keys to avoid skew on null keys.
            named_id=f"coalesce(try_element_at({name_parts}, -1), string(message_id))",
        ),
    )


def fetch_referenced_resources(
    decoded_df: DataFrame, versions: VersionSource
) -> DataFrame:
    """Add the latest version of each message's referenced resource as `fetched` and its JSON as `fetched_json`.

    Uses a single store lookup and join instead of one fetch per message.
    """
    if not decoded_df.isStreaming:
        decoded_df = materialize(decoded_df)
        resource_keys = decoded_df.where("names_resource").selectExpr(
            "named_type AS resource_type", "named_id AS resource_id"
        )
        if callable(versions):
            versions = versions(resource_keys)
        else:
            versions = lookup_join(
                versions,
                broadcast_if_few(resource_keys.distinct()),
                resource_keys.columns,
                "left_semi",
            )
    latest_versions = get_latest_lines(versions).toDF(
        "named_type", "named_id", "line_bytes"
    )
    return parse_lines(
        lookup_join(decoded_df, latest_versions, ["named_type", "named_id"]), "fetched"
    )


def _with_resource(decoded_df: DataFrame, versions: VersionSource) -> DataFrame:
    """Add each message's `resource`, `resource_type` and `resource_id`."""
    fetched_df = fetch_referenced_resources(decoded_df, versions)
    resource_expr = case_when(
        [("is_echo", "NULL"), ("names_resource", "fetched")], otherwise="enclosed"
    )
    return evaluate_once(fetched_df, resource=resource_expr).select(
        "*",
        *cols(
            resource_type=RESOURCE.filled_text("resourceType"),
            resource_id=RESOURCE.text("id"),
        ),
    )


def route_changes(
    messages: DataFrame,
    versions: VersionSource,
    topics: Topics = TOPICS,
    accept_bare_names: bool = False,
) -> DataFrame:
    """Assign each message a `status` (ok, skipped, ignored or error), a `reason` and, if ok, a `topic`.

    `messages` must have message_id and body columns, and may be streaming if `versions` is a DataFrame.
    The result also includes the `resource` and the routing fields needed to build an envelope.
    """

    def build_outcome(status: str, reason: str = "string(NULL)") -> str:
        return f"struct('{status}' AS status, {reason} AS reason)"

    routed_df = evaluate_once(
        with_routing_fields(
            _with_resource(decode(messages, accept_bare_names), versions)
        ),
        topic=build_topic_expr("action", topics),
        outcome=case_when(
            [
                ("failure IS NOT NULL", build_outcome("error", "failure")),
                ("is_echo", build_outcome("skipped")),
                (
                    "names_resource AND resource IS NULL",
                    build_outcome("error", "'fetch failed'"),
                ),
                (
                    "resource_type IS NULL",
                    build_outcome("ignored", "'no resourceType'"),
                ),
                ("topic IS NULL", build_outcome("ignored", "'no mapping'")),
            ],
            otherwise=build_outcome("ok"),
        ),
    )
    return routed_df.select(
        *messages.columns,
        "outcome.*",
        "topic",
        "resource",
        "resource_type",
        "resource_id",
        "patient_ref",
        "stated_time",
    )
