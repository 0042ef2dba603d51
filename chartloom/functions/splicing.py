"""Replace selected values in JSON text while preserving the rest verbatim.

Parsing and reserializing loses key order, trailing zeros, lone surrogates and digits beyond decimal precision.
In FHIR, even a trailing zero is significant. These helpers run in Python and assume the input is valid JSON.
"""

import json
import re
from collections.abc import Mapping
from functools import cached_property

from chartloom.functions.documents import JSON_STRING

_NON_WHITESPACE_RUN_PATTERN = re.compile(rf'(?:{JSON_STRING}|[^" \t\r\n]++)++')


class JsonText:
    """A JSON value with no whitespace between tokens. A missing value has empty text and is falsy."""

    def __init__(self, text: str = ""):
        self.text = text

    @classmethod
    def compacted(cls, text: str) -> "JsonText":
        return cls("".join(_NON_WHITESPACE_RUN_PATTERN.findall(text)))

    def __bool__(self) -> bool:
        return bool(self.text)

    def __getitem__(self, key: str) -> "JsonText":
        """Return the value for `key`, using the last occurrence if the key is duplicated."""
        return JsonText(self.text[self._spans.get(key, slice(0))])

    @property
    def is_object(self) -> bool:
        return self.text.startswith("{")

    @property
    def is_list(self) -> bool:
        return self.text.startswith("[")

    @property
    def string(self) -> str | None:
        """The decoded string, or None if the value is not a string."""
        return json.loads(self.text) if self.text.startswith('"') else None

    def items(self) -> list["JsonText"]:
        """Return the array elements, or an empty list if the value is not an array."""
        return (
            [JsonText(self.text[span]) for span in self._spans.values()]
            if self.is_list
            else []
        )

    def with_values(self, updates: Mapping[str | int, str]) -> str:
        """Return the text with new JSON values at the given keys or indexes. Missing object keys are appended."""
        parts, offset = [], 0
        for span, value in sorted(
            (self._spans[key], value)
            for key, value in updates.items()
            if key in self._spans
        ):
            parts += [self.text[offset : span.start], value]
            offset = span.stop
        new_fields = "".join(
            f",{json.dumps(key)}:{value}"
            for key, value in updates.items()
            if key not in self._spans
        )
        return "".join(
            [
                *parts,
                self.text[offset:-1],
                new_fields if self._spans else new_fields[1:],
                self.text[-1],
            ]
        )

    @cached_property
    def _spans(self) -> dict[str | int, slice]:
        """The text slice of each value, by object key or array index."""
        text = self.text
        is_object = self.is_object
        spans = {}
        offset = 0
        if (is_object or self.is_list) and len(text) > 2:
            # Only end offsets are needed, so skip converting numbers, which can be arbitrarily long.
            scan_once = json.JSONDecoder(parse_int=len, parse_float=len).scan_once
            while offset < len(text) - 1:
                key, offset = (
                    scan_once(text, offset + 1) if is_object else (len(spans), offset)
                )
                spans[key] = slice(offset + 1, offset := scan_once(text, offset + 1)[1])
        return spans
