"""Declarative JSON message schemas, used for both validation and typed column extraction."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom.functions.documents import (
    FIELD_MAP,
    Json,
    parse_strict,
    restore_original_keys,
)
from chartloom.functions.sql import cols, evaluate_once, literal, record


def get_field(map_expr: str, key: str) -> Json:
    """Look up a key in a JSON object parsed as a map. Repeated lookups are faster on a map than on a variant."""
    return Json(f"{map_expr}[{literal(key)}]")


@dataclass(frozen=True)
class Field:
    """A field type: `fits` builds its validation predicate and `read` builds its typed column expression."""

    fits: Callable[[Json], str]
    read: Callable[[Json], str]

    def or_null(self) -> "Field":
        return Field(
            lambda value: f"({value.is_null()} OR {self.fits(value)})", self.read
        )


TEXT = Field(Json.is_text, Json.text)
INSTANT = Field(lambda value: f"{value.instant()} IS NOT NULL", Json.instant)
COUNT = Field(
    lambda value: f"({value.number()} >= 0 AND {value.number()} % 1 = 0)",
    Json.whole_number,
)
ANY_OBJECT = Field(Json.is_object, Json.value)


@dataclass(frozen=True)
class ObjectSchema:
    """Schema for a required JSON object. Undeclared keys are violations unless `extensible` is true."""

    keys: Mapping[str, "Field | Shape"]
    extensible: bool = False

    def check(self, messages: DataFrame) -> DataFrame:
        """Validate each `body`, adding `message` (a map of its fields), `valid` and `violations` (the invalid keys)."""
        parsed_df = evaluate_once(messages, message=parse_strict("body", FIELD_MAP))
        violations_expr = (
            f"IF(message IS NULL, array('body'), {self._offending('message', '')})"
        )
        return evaluate_once(
            parsed_df.select("*", *cols(found=violations_expr)),
            offending="sort_array(found)",
        ).selectExpr(
            *messages.columns,
            "message",
            "size(offending) = 0 AS valid",
            "array_join(offending, ',') AS violations",
        )

    def columns(self, map_expr: str = "message") -> dict[str, str]:
        """Return a typed SQL expression for each declared key of a validated message."""
        return {
            key: field_type.read(get_field(map_expr, key))
            for key, field_type in self.keys.items()
        }

    def fits(self, value: Json) -> str:
        return value.is_object()

    def read(self, value: Json) -> str:
        return record(**self.columns(value.fields()))

    def _offending(self, map_expr: str, prefix: str) -> str:
        """Build a SQL array of the keys that violate the schema, including keys in nested objects."""
        values = {key: get_field(map_expr, key) for key in self.keys}
        field_checks = ", ".join(
            f"IF({field_type.fits(values[key])}, NULL, '{prefix}{key}')"
            for key, field_type in self.keys.items()
        )
        violation_arrays = [f"array_except(array({field_checks}), array(NULL))"]
        for key, field_type in self.keys.items():
            if isinstance(field_type, ObjectSchema):
                nested_violations = field_type._offending(
                    values[key].fields(), f"{prefix}{key}."
                )
                violation_arrays.append(
                    f"IF({field_type.fits(values[key])}, {nested_violations}, array())"
                )
        if not self.extensible:
            unknown_keys = restore_original_keys(
                f"array_except(map_keys({map_expr}), {literal(list(self.keys))})",
                map_expr,
            )
            violation_arrays.append(
                f"transform({unknown_keys}, key -> concat('{prefix}', key))"
            )
        return f"concat({', '.join(violation_arrays)})"
