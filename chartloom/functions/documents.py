"""Strict JSON parsing and typed field accessors built on Spark's variant type."""

from collections.abc import Iterable
from dataclasses import dataclass

from chartloom.functions.sql import literal, is_in
from chartloom.functions.times import parse_date, parse_instant

FIELD_MAP = "map<string,variant>"

_ASCII_SPACE = literal(" \t\n\r\x0b\x0c")

# Strict RFC 8259: disable Spark's extensions and lift the parser's string and number length limits.
_MAX_LENGTH_LITERAL = f"'{2**31 - 1}'"
_STRICT_JSON_OPTIONS = (
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxStringLen', {_MAX_LENGTH_LITERAL}, 'maxNumLen', {_MAX_LENGTH_LITERAL}"
)
UNLIMITED_JSON_OPTIONS = f"map({_STRICT_JSON_OPTIONS})"
_MAX_DEPTH = 1000
_OVERSIZED_ERROR_PREFIX = f"valid JSON is nested over {_MAX_DEPTH} levels deep or exceeds 128 MiB when parsed; it starts "
OVERSIZED_JSON_REASON = "JSON too deep or large"

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# The parser's key length limit is not configurable. A longer key is encoded as two fields that sort adjacently,
# one for its name and one for its value. `to_json_text` and `restore_original_keys` reverse the encoding.
_MAX_KEY_BYTES = 50_000
_LONG_KEY = "urn:chartloom:long-key:"


def is_blank(content: str) -> str:
    """Check whether string or binary content is null, empty or only ASCII whitespace."""
    return f"coalesce(trim(LEADING {_ASCII_SPACE} FROM string({content})) = '', true)"


def strip_whitespace(content: str) -> str:
    """Strip whitespace around a JSON object. Most inputs have none and skip the slow trim."""
    text = f"string({content})"
    return f"IF(startswith({text}, '{{') AND endswith({text}, '}}'), {text}, trim(BOTH {_ASCII_SPACE} FROM {text}))"


def remove_line_breaks(text: str) -> str:
    """Replace line breaks with spaces. This is safe for valid JSON, where they only occur between tokens."""
    return rf"replace(replace({text}, '\n', ' '), '\r', ' ')"


def parse_strict(content: str, sql_type: str = "variant") -> str:
    """Parse string or binary content as `sql_type`; return null unless it is exactly one JSON value in valid UTF-8.

    Spark's parser ignores anything after the first value. To detect trailing data, the content is
    parsed as the first element of an array whose second element must be the content's own hash.
    """
    text = f"string({content})"
    parsed_array = _parse_list(f"try_validate_utf8({text}), ',', xxhash64({text})")
    hash_matches = f"try_variant_get(get(listed, 1), '$', 'bigint') = xxhash64({text})"
    value = (
        "listed[0]"
        if sql_type == "variant"
        else f"try_variant_get(listed[0], '$', '{sql_type}')"
    )
    return f"transform(array({parsed_array}), listed -> IF({hash_matches}, {value}, NULL))[0]"


def parse_or_fail(content: str) -> str:
    """Parse like `parse_strict`, but raise if `is_oversized`, so readers that skip bad input don't lose valid JSON."""
    error_expr = f"raise_error(concat({literal(_OVERSIZED_ERROR_PREFIX)}, left(string({content}), 100)))"
    return f"coalesce({parse_strict(content)}, IF({is_oversized(content)}, {error_expr}, NULL))"


def parse_valid_json(content: str) -> str:
    """Parse string or binary content that is known to be valid JSON or null into a variant."""
    return f"get({_parse_list(f'string({content})')}, 0)"


def to_json_text(variant: str) -> str:
    """Serialize a variant as compact JSON, restoring any long keys."""
    encoded_key_regex = rf'"{_LONG_KEY}\w+:name":({JSON_STRING}),"{_LONG_KEY}\w+:value"'
    return f"regexp_replace(to_json({variant}), {literal(encoded_key_regex)}, '$1')"


def restore_original_keys(keys: str, fields: str) -> str:
    """Restore any encoded long keys in `keys` to their original names, using the parsed object's `fields` map."""
    names = f"filter({keys}, held -> held NOT LIKE '{_LONG_KEY}%:value')"
    return f"transform({names}, held -> IF(held LIKE '{_LONG_KEY}%:name', string({fields}[held]), held))"


def exceeds_variant_limits(content: str) -> str:
    """Check whether arbitrary content is valid JSON that `parse_strict` rejects for its depth or size."""
    is_rejected = f"octet_length({content}) > {2 * _MAX_DEPTH} AND {parse_strict(content)} IS NULL"
    return f"IF({is_rejected}, {is_oversized(content)}, false)"


def is_oversized(content: str) -> str:
    """Check whether content already rejected by `parse_strict` is valid JSON that is too deep or large for a variant.

    The parser can skip a value of any size. Only a single JSON value is valid both after a key and inside an array.
    """
    text = f"string({content})"
    shortened_text = _shorten_long_keys(text)

    def parses_between(prefix: str, suffix: str) -> str:
        wrapped = f"""concat('{{"value":{prefix}', {shortened_text}, '{suffix},"hash":', xxhash64({text}), '}}')"""
        options = (
            f"map({_STRICT_JSON_OPTIONS}, 'maxNestingDepth', {_MAX_LENGTH_LITERAL})"
        )
        return f"from_json({wrapped}, 'hash bigint', {options}).hash = xxhash64({text})"

    is_candidate = (
        f"octet_length({content}) > {2 * _MAX_DEPTH} AND is_valid_utf8({text})"
    )
    return f"(({is_candidate} AND {parses_between('', '')} AND {parses_between('[', ']')}) IS TRUE)"


def _parse_list(elements: str) -> str:
    options = f"map({_STRICT_JSON_OPTIONS}, 'maxNestingDepth', '{_MAX_DEPTH + 1}')"
    wrapped = f"concat('[', {elements}, ']')"
    attempts = (
        f"from_json({text}, 'array<variant>', {options})"
        for text in (wrapped, _shorten_long_keys(wrapped))
    )
    return f"coalesce({', '.join(attempts)})"


def _shorten_long_keys(text: str) -> str:
    tokens = f"""regexp_extract_all({text}, {literal(rf'{JSON_STRING}(?:\s*+:)?|[^"]++|(?s:.++)')}, 0)"""
    key = f"""'"{_LONG_KEY}', md5(token)"""
    fields = f"""concat({key}, ':name":', left(token, length(token) - 1), ',', {key}, ':value":')"""
    is_long_key = f"""octet_length(token) > {_MAX_KEY_BYTES} AND startswith(token, '"') AND endswith(token, ':')"""
    shortened_text = f"array_join(transform({tokens}, token -> IF({is_long_key}, {fields}, token)), '')"
    return f"IF(octet_length({text}) > {_MAX_KEY_BYTES}, {shortened_text}, {text})"


def may_contain_strings(content: str, values: Iterable[str]) -> str:
    """Build a cheap prefilter to run before parsing: false only if no JSON string in the content is in `values`.

    Content with an escape sequence that could encode part of a value always passes.
    """
    substrings = [f'"{value}"' for value in values] + ["\\u", "\\/"]
    return f"({' OR '.join(f'contains(string({content}), {literal(substring)})' for substring in substrings)})"


@dataclass(frozen=True)
class Json:
    """Typed accessors for a variant, using paths like `name[0].family`. The empty path selects the root value.

    A field that is missing or has a different JSON type returns null. Unlike `variant_get`, these
    accessors never coerce between numbers and strings.
    """

    variant: str

    def _get(self, path: str, sql_type: str) -> str:
        return f"try_variant_get({self.variant}, '${'.' if path else ''}{path}', '{sql_type}')"

    def _type(self, path: str) -> str:
        return f"schema_of_variant({self.value(path)})"

    def value(self, path: str = "") -> str:
        """Return the field as a variant."""
        return self._get(path, "variant") if path else self.variant

    def has(self, path: str) -> str:
        """Check whether the key exists, even if its value is null."""
        return f"({self.value(path)} IS NOT NULL)"

    def is_null(self, path: str = "") -> str:
        """Check whether the field is missing or null."""
        return f"(NOT {self.has(path)} OR is_variant_null({self.value(path)}))"

    def is_object(self, path: str = "") -> str:
        return f"({self._get(path, 'struct<>')} IS NOT NULL)"

    def is_text(self, path: str = "") -> str:
        return f"({self._type(path)} <=> 'STRING')"

    def is_number(self, path: str = "") -> str:
        return is_in(
            f"substring_index({self._type(path)}, '(', 1)",
            ("BIGINT", "DECIMAL", "DOUBLE"),
        )

    def text(self, path: str = "") -> str:
        return f"IF({self.is_text(path)}, {self._get(path, 'string')}, NULL)"

    def filled_text(self, path: str = "") -> str:
        """Like `text`, but also return null for an empty string."""
        text = self._get(path, "string")
        return f"IF({self.is_text(path)} AND {text} != '', {text}, NULL)"

    def number(self, path: str = "", sql_type: str = "double") -> str:
        """Return a number as `sql_type`. String and decimal types preserve the original digits."""
        return f"IF({self.is_number(path)}, {self._get(path, sql_type)}, NULL)"

    def whole_number(self, path: str = "") -> str:
        return f"IF({self.number(path)} % 1 = 0, {self._get(path, 'bigint')}, NULL)"

    def instant(self, path: str = "") -> str:
        return parse_instant(self._get(path, "string"))

    def date(self, path: str = "") -> str:
        return parse_date(self._get(path, "string"))

    def items(self, path: str = "") -> str:
        """Return a JSON array as `array<variant>`."""
        return self._get(path, "array<variant>")

    def fields(self, path: str = "") -> str:
        """Return a JSON object as `map<string, variant>`."""
        return self._get(path, FIELD_MAP)


class Fhir(Json):
    """Accessors for the FHIR data types common to all resources."""

    def code(self, path: str = "") -> str:
        """Return the code of a CodeableConcept's first coding."""
        return self.text(f"{path}.coding[0].code".lstrip("."))

    def display(self, path: str = "") -> str:
        """Return the display text of a CodeableConcept's first coding."""
        return self.text(f"{path}.coding[0].display".lstrip("."))

    def bare_id(self, path: str = "") -> str:
        """Extract the ID from a Reference of the form `urn:uuid:id`, `Type/id` or `Type?identifier=system|id`."""
        id_expr = self.text(f"{path}.reference".lstrip("."))
        for separator in "/:|":
            id_expr = f"substring_index({id_expr}, '{separator}', -1)"
        return id_expr

    def first(self, path: str, predicate: str) -> str:
        """Return the first array element that satisfies `predicate`, which refers to the element as `ITEM`."""
        return f"get(filter({self.items(path)}, item -> {predicate}), 0)"


ITEM = Fhir("item")
RESOURCE = Fhir("resource")
