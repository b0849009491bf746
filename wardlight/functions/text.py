"""String formatting for labels and alerts.

These helpers take and return SQL expression strings. A label uses them dozens of times, and a SQL string reaches
the JVM in a single call, whereas the equivalent ``Column`` expression tree would need thousands.
"""

from collections.abc import Callable
from string import Formatter


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_one_decimal(expr: str) -> str:
    """Build SQL that formats a double to one decimal place, with exact zero as ``0`` and null as ``nan``.

    A decimal pattern applies half-even rounding to the exact binary value, so 120.35 becomes 120.3. Spark's
    ``round`` and ``format_string`` would round the shortest decimal representation instead.
    """
    return f"if({expr} = 0, '0', coalesce(replace(format_number({expr}, '0.0'), '∞', 'inf'), 'nan'))"


def render_template(template: str, resolve_field: Callable[[str], str] = str) -> str:
    """Build SQL that replaces each ``{name}`` with ``resolve_field(name)``, by default the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(quote_literal(literal))
        if name:
            parts.append(f"string({resolve_field(name)})")
    return f"concat({', '.join(parts)})"
