"""Text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def title_case(col) -> Column:
    """Lower-case, then capitalise the first letter of every run of letters.

    Unlike ``initcap``, a letter after an apostrophe, hyphen or digit starts a
    new word: "o'neil ROLE-playing 3d" becomes "O'Neil Role-Playing 3D".
    """
    lowered = F.lower(_c(col))
    runs = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")) \
        .otherwise(F.array_join(capitalised, ""))


def contains_flag(col, pattern: str, regex: bool = False) -> Column:
    """True when the text contains ``pattern``; NULL text gives NULL."""
    return _c(col).rlike(pattern) if regex else _c(col).contains(pattern)


def range_midpoint(col, prefix: str) -> Column:
    """Midpoint of text like 'prefix: 1000–1500', or the lone number after the prefix.

    NULL when the text does not start with ``prefix``.  The range separator is
    an en dash or a hyphen.
    """
    text = _c(col)
    numbers = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    first = F.element_at(numbers, 1).try_cast("double")
    second = F.element_at(numbers, 2).try_cast("double")
    value = F.when(F.size(numbers) >= 2, (first + second) / 2.0).when(F.size(numbers) == 1, first)
    return F.when(text.startswith(prefix), value)
