"""String matching and extraction expressions.

``has`` reproduces a SQL ``LIKE '%term%'`` whose case folding covers ASCII
letters only: 'A'..'Z' fold to 'a'..'z', every other character (including
accented letters) must match exactly, and '%' and '_' in the term stay
wildcards.  ``contains_folded`` is a literal substring test after Unicode
lower-casing, as type-ahead lookups use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Address pattern used for e-mail extraction from free-text contact fields
# (the '|' inside the last class is part of the published pattern).
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"

# Java regex flags giving Python-like behaviour: Unicode \b, \w, \s and \d.
UNICODE = "(?U)"


def ascii_fold(c: Column) -> Column:
    return F.translate(c, _UPPER, _LOWER)


def _ascii_fold_text(term: str) -> str:
    return term.translate(str.maketrans(_UPPER, _LOWER))


def has(c: Column, term: str) -> Column:
    """``c LIKE '%term%'`` with ASCII-only case folding; NULL never matches."""
    pattern = "%" + _ascii_fold_text(term).replace("\\", "\\\\") + "%"
    return F.coalesce(ascii_fold(c).like(pattern), F.lit(False))


def contains_folded(c: Column, term: str) -> Column:
    """Literal substring test after Unicode lower-casing; NULL never matches."""
    return F.coalesce(F.instr(F.lower(c), term.lower()) > 0, F.lit(False))


def first_match(c: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost regex match (or one of its groups); NULL when nothing matches."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def extract_email(c: Column) -> Column:
    """First e-mail address in a free-text field, case kept, else NULL."""
    return first_match(c, UNICODE + EMAIL_PATTERN)


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes blanks)."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def blank_to_null(c: Column) -> Column:
    return F.when(strip_ws(c) != "", c)


def collapse_ws(c: Column) -> Column:
    """White space runs (including no-break spaces) become one blank; trimmed."""
    spaced = F.regexp_replace(c, r"(?U)[\s\x1c-\x1f]+", " ")
    return strip_ws(spaced)
