"""Resolves the CSS cascade of embedded stylesheets and inline styles for properties that affect text extraction.

Only compound selectors (tag, id and classes) are evaluated. A rule with any further condition, such as an ancestor,
``:hover`` or ``@media``, never hides text, but it does prevent stylesheets from hiding text that it might show. This
preserves all potentially visible text. External stylesheets are not fetched.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

from wardlight.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:-type)?\s*+:\s*+([a-z-]++)([^;]*+)"
)
_HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_BRACKETS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_NAME = re.compile(r"[.#]?[\w-]+|\*")
_COMPOUND_SELECTOR = re.compile(r"(?:[\w-]++|\*)?(?:[.#][\w-]++)*+")

# Declaration precedence: !important, inline, specificity (ids, classes, tags), then source order.
_CascadePriority = tuple[int, ...]


@dataclass
class _SelectorRules:
    """A selector's winning declarations (``settled``) and properties that may conditionally show text."""

    settled: dict[str, tuple[_CascadePriority, str]] = field(default_factory=dict)
    may_show: set[str] = field(default_factory=set)


class Styles:
    """An index of the CSS rules in a page's ``style`` elements."""

    def __init__(self, sheets: Iterable[Element]) -> None:
        self._rules: dict[frozenset[str], _SelectorRules] = {}
        # Index each selector by one of its components to limit the candidates checked per element.
        self._selectors: dict[str, list[frozenset[str]]] = defaultdict(list)
        self._order = count()
        for sheet in sheets:
            is_unconditional = sheet.attributes.get("media", "").strip().lower() in (
                "",
                "all",
                "screen",
            )
            css = "".join(child for child in sheet.children if isinstance(child, str))
            for selectors, block, is_nested in _iter_css_blocks(css):
                if declarations := _parse_declarations(block):
                    for selector in _BRACKETS.sub(":", selectors).split(","):
                        self._add(
                            selector.strip(),
                            declarations,
                            is_unconditional and not is_nested,
                        )

    def of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set on ``element``, excluding inherited values."""
        inline = element.attributes.get("style", "")
        if not (inline or self._rules):
            return {}
        matching_rules = list(self._matching(element))
        may_show = {name for rules in matching_rules for name in rules.may_show}
        decls = [
            (priority, name, value)
            for rules in matching_rules
            for name, (priority, value) in rules.settled.items()
            if not (name in may_show and value in _HIDDEN_STYLE_VALUES[name])
        ]
        decls += [
            ((important, True), name, value)
            for name, (important, value) in _parse_declarations(inline).items()
        ]
        return {name: value for _, name, value in sorted(decls)}

    def _add(
        self,
        selector: str,
        declarations: dict[str, tuple[bool, str]],
        is_unconditional: bool,
    ) -> None:
        subject = _COMBINATOR.split(selector)[-1].partition(":")[0]
        names = [
            name if name[0] in ".#" else name.lower() for name in _NAME.findall(subject)
        ]
        if not names:
            return
        rules = self._rules_for(frozenset(names))
        always_applies = is_unconditional and _COMPOUND_SELECTOR.fullmatch(selector)
        specificity = subject.count("#"), subject.count("."), subject[0] not in "#.*"
        for name, (important, value) in declarations.items():
            if always_applies:
                candidate = (important, False, *specificity, next(self._order)), value
                rules.settled[name] = max(candidate, rules.settled.get(name, candidate))
            elif (
                name in _HIDDEN_STYLE_VALUES and value not in _HIDDEN_STYLE_VALUES[name]
            ):
                rules.may_show.add(name)

    def _rules_for(self, selector: frozenset[str]) -> _SelectorRules:
        if selector not in self._rules:
            self._rules[selector] = _SelectorRules()
            min((self._selectors[name] for name in selector), key=len).append(selector)
        return self._rules[selector]

    def _matching(self, element: Element) -> Iterator[_SelectorRules]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        keys = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        return (
            self._rules[selector]
            for key in keys
            for selector in self._selectors.get(key, ())
            if selector <= keys
        )


def _iter_css_blocks(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(prelude, body, is_nested)`` for each CSS block. The prelude is its selector list or at-rule."""
    preludes = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            prelude = preludes.pop()
            yield prelude, text, bool(preludes)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each supported property in ``block`` to the ``(important, value)`` of its winning declaration."""
    declarations = {}
    for name, value, rest in _DECLARATION.findall(block.lower()):
        important = rest.rstrip().endswith("important")
        if important or name not in declarations or not declarations[name][0]:
            declarations[name] = important, value
    return declarations
