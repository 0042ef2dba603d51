"""Resolve the CSS cascade for the four properties that control text visibility and layout.

Supports type, class, id and attribute selectors, with descendant and child combinators. Selectors with pseudo-classes
or sibling combinators are ignored, as are media queries that do not match every screen.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from chartloom.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]+)[^;!]*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(
    r"""([.#][\w-]++)|\[\s*+([\w-]++)\s*+(?:(=)\s*+(?:"([^"]*+)"|'([^']*+)'|([\w-]++))\s*+)?\]"""
)
_COMPOUND_SELECTOR = re.compile(
    rf"(?P<joint>^|\s*+>\s*+|\s++)(?=\S)(?P<tag>\*|[\w-]*+)(?P<tests>(?:{_SIMPLE_SELECTOR.pattern})*)"
)
_SCREEN_MEDIA_QUERY = re.compile(
    r"@media\s+(?:[^,]*,\s*)*(?:only\s+)?(?:all|screen)\s*(?:,|\Z)", re.IGNORECASE
)

# Tuples of property, value and `!important` flag (empty if absent).
Declarations = Sequence[tuple[str, str, str]]


class SelectorMatches(NamedTuple):
    """Indices of the compound selectors matched by an element's parent, and by any of its ancestors."""

    parent: frozenset[int] = frozenset()
    ancestors: frozenset[int] = frozenset()


class _CompoundSelector(NamedTuple):
    """A selector's conditions on a single element.

    `names` holds the tag, `.class` and `#id`, and `joint` is the preceding combinator. Only the last compound of a
    selector has declarations.
    """

    names: frozenset[str]
    attributes: Sequence[tuple[str, str | None]]
    joint: str
    specificity: tuple[int, int, int]
    declarations: Declarations = ()


class StyleResolver:
    """Resolves element styles. Selectors are matched top-down, so the cost per element does not grow with depth."""

    def __init__(self, stylesheets: Sequence[str]):
        self._steps: list[_CompoundSelector] = []
        self._by_name = defaultdict(list)
        for selectors, declarations in (
            rule for stylesheet in stylesheets for rule in _parse_rules(stylesheet)
        ):
            for compounds in filter(None, map(_parse_selector, selectors.split(","))):
                for compound in [
                    *compounds[:-1],
                    compounds[-1]._replace(declarations=declarations),
                ]:
                    self._by_name[min(compound.names, default="*")].append(
                        len(self._steps)
                    )
                    self._steps.append(compound)

    def of(
        self, element: Element, context: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return an element's cascaded values and the selector matches to pass to its children.

        Precedence is by `!important`, then inline style, then specificity, then source order.
        """
        attributes, declarations, matched = element.attributes, [], ()
        if self._steps:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {"*", element.tag, f"#{attributes.get('id', '')}", *classes}
            candidates = (
                index for name in names for index in self._by_name.get(name, ())
            )
            matched = frozenset(
                index
                for index in candidates
                if self._applies(index, names, attributes, context)
            )
            context = SelectorMatches(
                matched,
                (
                    context.ancestors
                    if matched <= context.ancestors
                    else context.ancestors | matched
                ),
            )
        for index in sorted(
            matched, key=lambda index: (self._steps[index].specificity, index)
        ):
            declarations += self._steps[index].declarations
        if "style" in attributes:
            declarations += _DECLARATION.findall(attributes["style"].lower())
        declarations.sort(key=lambda declaration: bool(declaration[2]))
        return {name: value for name, value, _ in declarations}, context

    def _applies(
        self,
        index: int,
        names: set[str],
        attributes: dict[str, str],
        context: SelectorMatches,
    ) -> bool:
        compound = self._steps[index]
        combinator_matches = not compound.joint or index - 1 in (
            context.parent if ">" in compound.joint else context.ancestors
        )
        has_attributes = all(
            key in attributes and value in (None, attributes[key])
            for key, value in compound.attributes
        )
        return combinator_matches and compound.names <= names and has_attributes


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, Declarations]]:
    """Yield the selectors and declarations of each rule that applies to screen media."""
    tokens = re.split(
        r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)|<!--|-->", "", stylesheet)
    )
    # For each open block: its prelude, and whether all enclosing blocks apply.
    block_stack = [("@media all", True)]
    for text, brace in zip(tokens[::2], tokens[1::2]):
        prelude, applies = block_stack[-1]
        if brace == "{":
            block_stack.append(
                (
                    text.rpartition(";")[2].strip(),
                    applies and bool(_SCREEN_MEDIA_QUERY.match(prelude)),
                )
            )
        elif len(block_stack) > 1:
            block_stack.pop()
            if applies and (declarations := _DECLARATION.findall(text.lower())):
                yield prelude, declarations


def _parse_selector(selector: str) -> list[_CompoundSelector]:
    """Parse a selector into compound selectors. Return an empty list if it is invalid or unsupported."""
    compounds = []
    selector = selector.strip()
    pos = 0
    n_ids = 0
    n_classes_and_attrs = 0
    n_tags = 0
    while pos < len(selector):
        match = _COMPOUND_SELECTOR.match(selector, pos)
        if not match or not match["tag"] + match["tests"]:
            return []
        conditions, tag, pos = (
            _SIMPLE_SELECTOR.findall(match["tests"]),
            match["tag"].lower().strip("*"),
            match.end(),
        )
        n_new_ids = sum(name.startswith("#") for name, *_ in conditions)
        n_ids = n_ids + n_new_ids
        n_classes_and_attrs = n_classes_and_attrs + len(conditions) - n_new_ids
        n_tags = n_tags + bool(tag)
        names = frozenset(filter(None, [tag, *(name for name, *_ in conditions)]))
        attributes = [
            (key.lower(), "".join(values) if equals else None)
            for _, key, equals, *values in conditions
            if key
        ]
        compounds.append(
            _CompoundSelector(
                names, attributes, match["joint"], (n_ids, n_classes_and_attrs, n_tags)
            )
        )
    return compounds
