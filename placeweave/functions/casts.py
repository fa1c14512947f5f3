"""Lenient numeric casts: malformed text becomes null instead of failing.

Raw sources deliver numbers as text with padding, suppression markers
('<5'), placeholders ('-'), decimal commas ('71,3') and empty strings.
``try_cast`` alone is too permissive for doubles (it accepts Java literals
such as '1.5d' or 'Infinity'), so a value must first match a plain decimal
pattern; surrounding ASCII white space is ignored. Integers beyond 32 bits
become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^[ \t\n\x{0B}\f\r]+|[ \t\n\x{0B}\f\r]+$"


def _trimmed(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lenient_int(c: Column | str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def lenient_double(c: Column | str) -> Column:
    t = _trimmed(c)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def is_valid_int(c: Column | str) -> Column:
    """True when the text is a valid 32-bit integer, false otherwise (null for null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), lenient_int(c).isNotNull())


def is_valid_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), lenient_double(c).isNotNull())
