"""Parse HTML into an element tree, inferring the tags that the HTML standard makes optional."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import count

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
LIST_TAGS = frozenset({"ul", "ol", "menu", "dir"})
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "template", "object", "button"}
_TABLE_SCOPE_TAGS = frozenset({"table", "template"})

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "dt": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "dd": ({"dt", "dd"}, _SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)
    ),
}

# Matches a comment, tag or declaration. Each may run to the end of the input, so matching never backtracks.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its tag, attributes and child elements or text. `number` increases in document order."""

    def __init__(self, tag: str, attributes: dict[str, str], number: int = 0):
        self.tag = tag
        self.attributes = attributes
        self.number = number
        self.children: list[Element | str] = []


class _OpenElementStack:
    """The stack of open elements. It is also indexed by tag, so operations do not slow down with nesting depth."""

    def __init__(self, body: Element):
        self._blocks, self._others = [body], [body]
        self._by_tag = defaultdict(list)
        self._numbers = count(1)

    @property
    def current(self) -> Element:
        block = self._blocks[-1]
        non_block = self._others[-1]
        return block if block.number > non_block.number else non_block

    def add(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, attributes, next(self._numbers))
        self.current.children.append(element)
        (self._blocks if tag in BLOCK_TAGS else self._others).append(element)
        self._by_tag[tag].append(element)
        return element

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the `number` of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [stack[-1].number for tag in tags if (stack := self._by_tag.get(tag))],
            default=0,
        )

    def close(
        self,
        tags: Iterable[str],
        scope_tags: Iterable[str] = (),
        but_blocks: bool = False,
    ) -> bool:
        """Close the innermost of `tags` and its descendants, unless one of `scope_tags` is open inside it."""
        if (
            not (number := self.innermost(tags))
            or number < self.current.number
            and number < self.innermost(scope_tags)
        ):
            return False
        for stack in [self._others] if but_blocks else [self._others, self._blocks]:
            while stack[-1].number >= number:
                self._by_tag[stack.pop().tag].pop()
        return True


class HtmlTree:
    """A parsed page's `root` element, `title` and style `sheets`. Accepts any input, at any nesting depth."""

    def __init__(self, html: str):
        self.root = Element("html", {})
        body = Element("body", {})
        self.title = None
        self.sheets = []
        self.root.children.append(body)
        self._open = _OpenElementStack(body)
        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, (closing_slash, name, attributes) = match.end(), match.groups("")
            # Head content is never rendered, wherever it appears, so no head element is needed.
            if (tag := name.lower()) in ("", "head"):
                continue
            if tag in ("html", "body"):
                element = body if tag == "body" else self.root
                element.attributes = (
                    _parse_attributes("" if closing_slash else attributes)
                    | element.attributes
                )
            elif closing_slash:
                self._end(tag)
            elif self._start(tag, attributes) and tag in _RAW_TEXT_TAGS:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                self._add_raw_text(tag, html[pos:end])
                pos = end
            elif tag == "pre" and html.startswith("\n", pos):
                pos += 1
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if text:
            self._open.current.children.append(_decode_entities(text))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style" and self._open.current.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.sheets.append(text)
        elif (
            tag == "title" and self.title is None and not self._open.innermost({"svg"})
        ):
            self.title = " ".join(_decode_entities(text).split())
        self._open.current.children.append(
            _decode_entities(text).removeprefix("\n") if tag == "textarea" else text
        )

    def _start(self, tag: str, attributes: str = "") -> bool:
        """Add an element for a start tag and return whether it remains open."""
        if tag in _TABLE_PART_TAGS and not self._open.innermost({"table"}):
            self._start("table")
        if tag in BLOCK_TAGS:
            self._open.close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            while self._open.close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in CELL_TAGS and self._open.innermost({"tr"}) < self._open.innermost(
            _TABLE_SCOPE_TAGS
        ):
            self._start("tr")
        element = self._open.add(tag, _parse_attributes(attributes))
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._open.innermost({"svg", "math"})
        ):
            self._open.close({tag})
        return self._open.current is element

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._open.close({tag}, _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            closed = self._open.close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                () if tag == "template" else _SCOPE_TAGS,
            )
            if tag == "p" and not closed:
                self._open.current.children.append(Element(tag, {}))
        else:
            # Blocks that were opened inside a misnested inline element stay open.
            self._open.close({tag}, _SCOPE_TAGS, but_blocks=True)


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
