"""Extracts the visible plain text from HTML pages, including navigation and footers.

Paragraphs and headings are separated by a blank line, and other blocks by a newline. Lists are bulleted or numbered
and indented, preformatted text is preserved, and table cells are aligned. Visibility is determined by tags,
attributes, and embedded and inline CSS (see `html_styles`); scripts are not run.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from wardlight.llm.html_styles import Styles
from wardlight.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, parse_html
from wardlight.llm.list_markers import BULLET, STYLE_OF_TYPE, Numbering
from wardlight.llm.tasks import sliced_udf, use_small_batches
from wardlight.llm.text_layout import Cell, TextFlow, render_table_lines

# Elements whose content browsers do not render.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED_TAGS = frozenset(["listing", "plaintext", "pre", "textarea", "xmp"])
# Number of newlines before and after an element, based on its tag and display style.
_SPACING = {
    **dict.fromkeys(BLOCKS | {"caption", "option", "textarea"}, 1),
    **dict.fromkeys(
        HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}, 2
    ),
}
_BLOCK_STYLES = frozenset(["block", "flex", "grid", "list-item", "table", "table-row"])
_INDENTS = {"blockquote": "  ", "dd": "  "}
_LEFT_PADDING_RATIOS = {"center": 0.5, "right": 1.0}
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Apply `extract_visible_text` to the ``html`` column and return ``page_id``, ``text`` and ``n_chars``.

    Null ids and duplicate rows are preserved.
    """
    use_small_batches(pages.sparkSession)
    texts = pages.select("page_id", extract_visible_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_visible_text(html: Column | str) -> Column:
    """Extract each page's visible text, with no size or depth limit. Null or empty pages yield an empty string."""
    return sliced_udf(
        lambda pages: pa.array(
            map(render, pages.fill_null("").to_pylist()), pa.string()
        ),
        "string",
    )(html)


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    page, flow = parse_html(html), TextFlow()
    styles = Styles(page.sheets)
    # Traverse with a stack of generators, one per open element, to avoid the recursion limit.
    # Apply only inline styles to the root: a stylesheet that hides the whole page expects a script to reveal it.
    stack = [_visit(page.root, Styles([]).of(page.root), _RenderContext(flow))]
    while stack:
        child, context = next(stack[-1], (None, None))
        if child is None:
            stack.pop()
        elif isinstance(child, Element):
            stack.append(_visit(child, styles.of(child), context))
        elif context.visible:
            (context.flow.write_verbatim if context.verbatim else context.flow.write)(
                child
            )
    return flow.text()


class _RenderContext(NamedTuple):
    """Inherited rendering state, including the output ``flow``, list ``numbering`` and table ``rows``."""

    flow: TextFlow
    visible: bool = True
    verbatim: bool = False
    numbering: Numbering | None = None
    rows: list[list[Cell]] | None = None


_Visit = Iterator[tuple[Element | str, _RenderContext]]


def _visit(element: Element, style: dict[str, str], context: _RenderContext) -> _Visit:
    """Lay out ``element``, yielding each child and its context for the caller to render."""
    tag = element.tag
    attributes = element.attributes
    flow = context.flow
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or is_closed_dialog
    ):
        return
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            verbatim=style.get("white-space", "pre").startswith(("pre", "break"))
        )

    spacing = 1 if tag in LISTS and context.numbering else _SPACING.get(tag, 0)
    if "display" in style and tag != "table":
        spacing = (
            0
            if style["display"].startswith("inline")
            else max(spacing, style["display"] in _BLOCK_STYLES)
        )
    marker = spacing and (
        _item_marker(element, context.numbering) if tag == "li" else _INDENTS.get(tag)
    )

    for foster_child in element.strays:
        yield foster_child, context
    flow.separate(spacing)
    if marker:
        flow.indent(marker)
    if tag == "br":
        flow.break_line()
    child_context = _build_child_context(element, style, context)
    for child in _get_visible_children(element):
        yield child, child_context
    if tag == "table":
        flow.separate(1)
        flow.write_verbatim("\n".join(render_table_lines(child_context.rows)))
    if marker:
        flow.dedent()
    flow.separate(spacing)


def _build_child_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    tag = element.tag
    if tag in LISTS:
        return context._replace(numbering=_build_numbering(element, style))
    if tag == "table":
        return context._replace(rows=[])
    if tag == "tr":
        context.rows.append([])
    elif tag in CELLS:
        pad_ratio = _LEFT_PADDING_RATIOS.get(
            style.get("text-align") or element.attributes.get("align", "").lower(), 0.0
        )
        cell = Cell(
            max(_get_int_attribute(element, "colspan", 1), 1),
            max(_get_int_attribute(element, "rowspan", 1), 1),
            pad_ratio,
        )
        context.rows[-1].append(cell)
        return context._replace(flow=cell.flow, numbering=None)
    return context


def _get_visible_children(element: Element) -> list[Element | str]:
    tag, children = element.tag, element.children
    if tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if tag == "table":
        return sorted(
            children, key=lambda child: (child.tag == "tfoot") - (child.tag == "thead")
        )
    if tag == "input" and (element.attributes.get("type") or "text").lower() in (
        "text",
        "submit",
        "button",
        "reset",
    ):
        return [f" {element.attributes.get('value', '')} "]
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _build_numbering(element: Element, style: dict[str, str]) -> Numbering:
    step, start = 1, 1
    if "reversed" in element.attributes:
        step = -1
        start = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
    default_style = (
        STYLE_OF_TYPE.get(element.attributes.get("type"), "decimal")
        if element.tag == "ol"
        else "disc"
    )
    list_style = style.get("list-style", "")
    is_supported = list_style.startswith(
        ("none", "disc", "circle", "square", "decimal", "lower", "upper")
    )
    return Numbering(
        list_style if is_supported else default_style,
        _get_int_attribute(element, "start", start),
        step,
    )


def _item_marker(item: Element, numbering: Numbering | None) -> str:
    if numbering is None:
        return BULLET
    numbering.number = _get_int_attribute(item, "value", numbering.number)
    return numbering.next_marker()


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
