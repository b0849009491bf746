"""Parses HTML into an element tree, inferring omitted optional tags.

Implements the tree construction rules of the HTML standard that affect text placement. Each step takes constant
time regardless of nesting depth, and malformed markup is never rejected.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
# Block-level elements, which start on a new line and implicitly close an open paragraph.
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
        header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp"""
    )
)

_VOID_TAGS = _tag_set(
    "area base basefont br col embed frame hr img input keygen link meta param source track wbr"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption")
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | _tag_set("table tr")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_SCOPE_TAGS = CELLS | _tag_set("applet button caption marquee object table template")

# Categories of open elements used by the rules below. The "#" prefix avoids collisions with tag names.
_TAG_CATEGORIES = {
    "#scope": _SCOPE_TAGS,
    "#list": _SCOPE_TAGS | LISTS,
    "#block": _SCOPE_TAGS | BLOCKS,
    "#item scope": (_SCOPE_TAGS | BLOCKS) - _tag_set("address div p"),
    "#table": _tag_set("table template"),
    "#heading": HEADINGS,
    "#cell": CELLS | {"caption"},
    "#row group": ROW_GROUPS,
    "#definition": _tag_set("dd dt"),
    "#annotation": _tag_set("rp rt"),
    "#foreign": _tag_set("svg math"),
}
_LOOKUP_KEYS_BY_TAG = {
    tag: (
        tag,
        *(category for category, members in _TAG_CATEGORIES.items() if tag in members),
    )
    for tag in frozenset().union(*_TAG_CATEGORIES.values())
}
# Start tag -> (element to close, scope boundary). The element stays open if the boundary was opened after it.
_IMPLIED_END_TAGS = {
    "li": [("li", "#item scope")],
    "a": [("a", "#block")],
    "button": [("button", "#scope")],
    "option": [("option", "#block")],
    "optgroup": [("option", "#block"), ("optgroup", "#block")],
    "tr": [("#cell", "#table"), ("tr", "#table")],
    "table": [("table", "#cell")],
    **dict.fromkeys(_TAG_CATEGORIES["#definition"], [("#definition", "#item scope")]),
    **dict.fromkeys(_TAG_CATEGORIES["#annotation"], [("#annotation", "ruby")]),
    **dict.fromkeys(HEADINGS, [("#heading", "#block")]),
    **dict.fromkeys(CELLS, [("#cell", "#table")]),
    **dict.fromkeys(
        ROW_GROUPS | {"caption"},
        [("#cell", "#table"), ("tr", "#table"), ("#row group", "#table")],
    ),
}
# The scope boundary that each end tag cannot cross. Unlisted tags default to "#block".
_END_TAG_SCOPES = {
    **dict.fromkeys(BLOCKS | _SCOPE_TAGS | {"select"}, "#scope"),
    **dict.fromkeys(_TABLE_PARTS | {"table"}, "#table"),
    "li": "#list",
    "template": "template",
}

# Matches a comment, tag or declaration without rescanning. Unterminated markup extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# Terminator patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    **{
        tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
        for tag in _tag_set(
            "iframe noembed noframes noscript script style textarea title xmp"
        )
    },
    "plaintext": re.compile(r"\Z"),
}
# Decimal character references too long to parse safely as integers. No code point is that large.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An element node. A table's ``strays`` are foster-parented nodes: found between its cells, rendered before it."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)
    strays: list["Element | str"] = field(default_factory=list)
    ended: bool = False


class Page(NamedTuple):
    """A parsed page: a single ``root`` representing both ``html`` and ``body``, and the active stylesheets."""

    root: Element
    sheets: list[Element]


def parse_html(html: str) -> Page:
    """Parse ``html`` into an element tree and collect its stylesheets."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(_unescape_entities(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end_tag(tag)
        elif tag:
            attributes = reversed(_ATTRIBUTE.findall(markup["attributes"]))
            builder.start_tag(
                tag,
                {
                    name.lower(): _unescape_entities("".join(value))
                    for name, *value in attributes
                },
            )
            # Self-closing syntax only takes effect in SVG and MathML.
            if (
                markup["attributes"].endswith("/")
                and builder.is_in_drawing
                and tag not in _VOID_TAGS
            ):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                start = pos
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                builder.add_text(
                    _unescape_entities(html[start:pos])
                    if tag == "textarea"
                    else html[start:pos]
                )
    builder.add_text(_unescape_entities(html[pos:]))
    return Page(builder.root, builder.sheets)


def _unescape_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", {})
        self.sheets: list[Element] = []
        self._open = [self.root]
        # Stack depths of the open elements, indexed by tag and by category.
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def is_in_drawing(self) -> bool:
        return self._depth("#foreign") > 0

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "body"):
            self.root.attributes = attributes | self.root.attributes
            return
        # <head> can be skipped: its valid children are already hidden, and any other content would close it.
        if tag in ("head", "colgroup") or (
            tag in _TABLE_PARTS and not self._depth("table")
        ):
            return
        for target, boundary in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(target, boundary)
        if tag in BLOCKS:
            self._end("p", "#scope")
        if tag in _TABLE_PARTS:
            self._prepare_table_for(tag)
        self._start(Element(tag, attributes))
        if tag == "style" and not self._depth("template"):
            self.sheets.append(self._open[-1])

    def end_tag(self, tag: str) -> None:
        if self._end(
            "#heading" if tag in HEADINGS else tag, _END_TAG_SCOPES.get(tag, "#block")
        ):
            return
        if tag in ("p", "br"):
            self._append(Element(tag, {}))
        elif tag in _FORMATTING_TAGS and self._depth(tag) > self._depth("#scope"):
            # Misnested end tag inside a descendant block: defer closing the element until that block closes.
            self._open[self._depth(tag)].ended = True

    def add_text(self, text: str) -> None:
        if text:
            self._append(text)

    def _prepare_table_for(self, tag: str) -> None:
        """Close any misplaced elements in the table, then open the row group and row that ``tag`` implies."""
        self._end_from(
            max(self._depth("#table"), self._depth("#row group"), self._depth("tr")) + 1
        )
        if (tag == "tr" or tag in CELLS) and self._open[-1].tag == "table":
            self._start(Element("tbody", {}))
        if tag in CELLS and self._open[-1].tag != "tr":
            self._start(Element("tr", {}))

    def _start(self, element: Element) -> None:
        self._append(element)
        if element.tag not in _VOID_TAGS:
            for key in _LOOKUP_KEYS_BY_TAG.get(element.tag, (element.tag,)):
                self._depths[key].append(len(self._open))
            self._open.append(element)

    def _append(self, node: Element | str) -> None:
        if self._open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PARTS
        ):
            self._open[self._depth("#table")].strays.append(node)
        else:
            self._open[-1].children.append(node)

    def _depth(self, key: str) -> int:
        """Return the depth of the innermost open element with the given tag or category, or 0 if there is none."""
        depths = self._depths.get(key)
        return depths[-1] if depths else 0

    def _end(self, target: str, boundary: str) -> bool:
        depth = self._depth(target)
        in_scope = depth > 0 and depth >= self._depth(boundary)
        if in_scope:
            self._end_from(depth)
        return in_scope

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ended:
            tag = self._open.pop().tag
            for key in _LOOKUP_KEYS_BY_TAG.get(tag, (tag,)):
                self._depths[key].pop()
