"""Text expressions: tokenising, pattern matches, normalising, searching.

All are native column expressions (Java regex dialect, code-point string
semantics), evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mobile-phone-like numbers: 1, then 3, 5, 7 or 8, then nine ASCII digits.
PHONE_PATTERN = "1[3578][0-9]{9}"

#: 3 to 20 letters, digits, '_' or '.', then a host of two or more labels.
EMAIL_PATTERN = r"^[A-Za-z0-9_.]{3,20}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+\z"


def email_valid(text: Column) -> Column:
    """Whether the whole text is an e-mail address by ``EMAIL_PATTERN``."""
    return text.rlike(EMAIL_PATTERN)


def split_on_space(text: Column) -> Column:
    """Split on every single U+0020; runs and edges give empty tokens."""
    return F.split(text, " ", -1)


def normalize_spaces(text: Column) -> Column:
    """Lower-case (locale-independent Unicode mapping), collapse every run
    of Unicode white space into one space and strip the ends."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def literal_pattern(needle: str) -> str:
    """A regex matching ``needle`` literally."""
    return r"\Q" + needle.replace(r"\E", r"\E\\E\Q") + r"\E"


def first_position(text: Column, needle: str) -> Column:
    """0-based index of the first occurrence, -1 when absent."""
    return F.instr(text, needle) - F.lit(1)


def occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences scanning left to right."""
    return F.regexp_count(text, F.lit(literal_pattern(needle)))
