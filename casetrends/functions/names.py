"""Column expressions that clean place names.

Sources spell some countries differently and wrap names in stray white space.
Aliasing is whole-value and case-sensitive; stripping removes the ASCII white
space characters only, so a trailing no-break space survives (it is data, not
padding, and removing it would merge names the sources keep apart).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alternative spellings and the standard name each maps to.
COUNTRY_ALIASES: dict[str, str] = {
    "US": "USA",
    "Korea, South": "South Korea",
    "Russian Federation": "Russia",
    "Burma": "Myanmar",
}

# The three aliases the ETL job applies (it leaves "Burma" as sent).
ETL_COUNTRY_ALIASES: dict[str, str] = {
    "US": "USA",
    "Korea, South": "South Korea",
    "Russian Federation": "Russia",
}

# Space, tab, newline, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alias_names(c: str | Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Replace whole values found in ``aliases``; everything else, NULL included, passes."""
    c = _col(c)
    if not aliases:
        return c
    expr = None
    for old, new in aliases.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return expr.otherwise(c)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing runs of ASCII white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def strip_all_whitespace(c: str | Column) -> Column:
    """Remove every Unicode white space character, no-break spaces included, from both ends."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$", "")


def clean_country(c: str | Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Alias, then strip, so ``' US'`` ends as ``'US'`` and ``'US'`` as ``'USA'``."""
    return strip_whitespace(alias_names(c, aliases))
