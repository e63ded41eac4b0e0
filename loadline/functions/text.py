"""Lenient text parsing expressions for raw, all-text input."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadline.columns import DATE_LAYOUTS, MISSING_TOKENS

#: A plain decimal number: optional sign, digits with an optional point and
#: fraction (or a bare fraction), optional exponent. Nothing else, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Digits that each field of a date layout takes.
LAYOUT_FIELDS = {"yyyy": "[0-9]{4}", "M": "[0-9]{1,2}", "MM": "[0-9]{2}", "d": "[0-9]{1,2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}", "mm": "[0-9]{2}", "ss": "[0-9]{2}"}


#: Layouts that a cast reads too, which is faster than taking the fields apart.
CAST_LAYOUTS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def null_missing_tokens(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Null out values equal to one of ``tokens``; exact, whole-value match."""
    return F.when(~c.isin(list(tokens)), c)


#: Characters a plain decimal number may contain.
_DECIMAL_CHARS = "0123456789.eE+-"


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number, false for junk, null for null.

    Text made only of digits, point, exponent letters and signs that also
    parses as a double is exactly a plain decimal number: over those
    characters the double grammar is ``sign? (digits (. digits?)? | . digits)
    (e sign? digits)?``. This is cheaper than matching :data:`DECIMAL_PATTERN`.
    """
    return (F.translate(c, _DECIMAL_CHARS, "") == F.lit("")) & c.try_cast("double").isNotNull()


def decimal_text_to_double(c: Column) -> Column:
    """Text to double: plain decimal numbers take their value, all else is null.

    Spellings that a bare cast would also accept (``12d``, ``0x1p3``,
    ``Infinity``, surrounding spaces) are rejected by the character check.
    """
    return F.when(F.translate(c, _DECIMAL_CHARS, "") == F.lit(""), c.try_cast("double"))


def parse_day_timestamp(c: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse text in one of ``layouts`` into a zone-less timestamp.

    A layout is made of the fields in :data:`LAYOUT_FIELDS`, parted by other characters;
    letters among these stand in single quotes. The whole value must match; the day and
    time must exist (no 2024-02-30, no second 60). Anything else, leading or trailing
    spaces included, gives null. The wall-clock time is kept as written.
    """
    standard = [x for x in layouts if x in CAST_LAYOUTS]
    pattern = "|".join("".join(LAYOUT_FIELDS.get(t) or re.escape(t.strip("'")) for t in _tokens(x)) for x in standard)
    cast = [F.when(c.rlike(f"^({pattern})\\z"), c.try_cast("timestamp_ntz"))] if standard else []
    return F.coalesce(*cast, *(_in_layout(c, x) for x in layouts if x not in CAST_LAYOUTS))


def _tokens(layout: str) -> list[str]:
    """The fields of a layout and what parts them."""
    return [m[0] for m in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", layout)]


def _in_layout(c: Column, layout: str) -> Column:
    tokens = _tokens(layout)
    pattern = "".join(LAYOUT_FIELDS.get(t) or re.escape(t.strip("'")) for t in tokens)
    fields = [t[0] for t in tokens if t in LAYOUT_FIELDS]
    parts = F.split(c, "[^0-9]+")
    year, month, day, hour, minute, second = (F.get(parts, fields.index(f)).try_cast("int") if f in fields else F.lit(0) for f in "yMdHms")
    return F.when(c.rlike(f"^{pattern}\\z") & (second < 60), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
