"""Generates list item markers: bullets, numbers, letters and Roman numerals."""

from dataclasses import dataclass
from string import ascii_lowercase

BULLET = "* "
# Maps the HTML ``type`` attribute to the equivalent CSS list style.
STYLE_OF_TYPE = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


@dataclass
class Numbering:
    """A list counter: its CSS ``style``, the next item's ``number``, and the ``step`` between items."""

    style: str = "disc"
    number: int = 1
    step: int = 1

    def next_marker(self) -> str:
        """Return the next marker and advance the counter. Numbers outside the style's range fall back to decimal."""
        number, style = self.number, self.style
        self.number += self.step
        if style == "none":
            return ""
        if not style.startswith(("decimal", "lower", "upper")):
            return BULLET
        label = str(number)
        if style.endswith(("alpha", "latin")) and number > 0:
            label = _to_letters(number)
        elif style.endswith("roman") and 0 < number < 4000:
            label = _to_roman(number)
        return f"{label.upper() if style.startswith('upper') else label}. "


def _to_letters(number: int) -> str:
    label = ""
    while number:
        number, letter_index = divmod(number - 1, len(ascii_lowercase))
        label = ascii_lowercase[letter_index] + label
    return label


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in _ROMAN.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label
