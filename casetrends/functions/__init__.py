"""Column expressions shared by the operators: name cleaning, tiers, dates, ratios."""

from casetrends.functions.dates import day_number, month_start, utc_date
from casetrends.functions.names import (
    ASCII_WHITESPACE,
    COUNTRY_ALIASES,
    ETL_COUNTRY_ALIASES,
    alias_names,
    clean_country,
    strip_whitespace,
)
from casetrends.functions.numeric import abs_diff, null_as_zero, percent_of
from casetrends.functions.tiers import CRITICAL, SEVERITY_BOUNDS, SEVERITY_LABELS, severity

__all__ = [
    "ASCII_WHITESPACE", "COUNTRY_ALIASES", "CRITICAL", "ETL_COUNTRY_ALIASES", "SEVERITY_BOUNDS",
    "SEVERITY_LABELS", "abs_diff", "alias_names", "clean_country", "day_number", "month_start",
    "null_as_zero", "percent_of", "severity", "strip_whitespace", "utc_date",
]
