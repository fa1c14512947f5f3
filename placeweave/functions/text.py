"""Accent folding and place-name keys as native Spark column expressions.

A name key is how two sources that spell one place differently meet in a join:
accents stripped (Unicode NFD, then nonspacing marks dropped), every run of
hyphens, apostrophes (U+0027, U+2019) or ASCII white space turned into one
space, lower-cased and trimmed. Null stays null.

Spark has no Unicode normalisation function, so accent stripping is done with
``translate`` over a table generated once from Python's ``unicodedata`` (every
precomposed character whose NFD form minus nonspacing marks is one character),
followed by removing any remaining nonspacing marks (``\\p{Mn}``), which
handles input that is already decomposed. Both steps run inside whole-stage
codegen; no Python runs per row.

Limit: characters whose decomposition leaves more than one character after
dropping marks (Hangul syllables, a few Indic vowel signs and musical
symbols) are left unchanged. None occur in Catalan or Spanish place names.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters joined into one space by the name key: hyphen, apostrophe,
# right single quotation mark and the six ASCII white-space characters.
NAME_KEY_SEPARATORS = r"[-'\x{2019} \t\n\x{0B}\f\r]+"

# Any remaining nonspacing mark (combining accents of decomposed input).
NONSPACING_MARKS = r"\p{Mn}"


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Return (from, to) strings for ``translate``: each precomposed character
    mapped to its NFD form without nonspacing marks, when that is one character."""
    src: list[str] = []
    dst: list[str] = []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        folded = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(folded) == 1 and folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: Column | str) -> Column:
    """Unicode NFD followed by removal of nonspacing marks. Null-safe."""
    src, dst = accent_fold_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), NONSPACING_MARKS, "")


def name_key(c: Column | str) -> Column:
    """Join key of a raw place name (see module docstring). Idempotent."""
    return F.trim(F.lower(F.regexp_replace(strip_accents(c), NAME_KEY_SEPARATORS, " ")))
