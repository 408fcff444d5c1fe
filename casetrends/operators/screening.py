"""Checks of single report rows, to set impossible ones aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions import clean_country, utc_date


def with_reasons(reports: DataFrame, countries: DataFrame, name: str = "reasons") -> DataFrame:
    """``reports`` with an array of the reasons against each row; sound rows have an empty one.

    ``countries`` holds the known ``country`` names; both sides are cleaned. A NULL country is
    unknown. Reports may lack the column ``recovered``. Only the few known names are joined, and
    adaptive execution sends them to the rows once their size is measured.
    """
    known = countries.select(clean_country("country").alias("_known")).where("_known IS NOT NULL").distinct()
    rows = reports.join(known, clean_country("country") == F.col("_known"), "left")
    counts = [c for c in ("confirmed", "deaths", "recovered") if c in reports.columns]
    negative = F.lit(False)
    for c in counts:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    ended = sum((F.coalesce(F.col(c), F.lit(0)) for c in counts[1:]), F.lit(0))
    checks = {"unknown country": F.col("_known").isNull(), "no count": F.col("confirmed").isNull(), "negative": negative,
              "too many": ended > F.col("confirmed"), "too early": utc_date("loaded_at") < F.col("date")}
    found = F.array_compact(F.array(*(F.when(check, reason) for reason, check in checks.items())))
    return rows.select(*reports.columns, found.alias(name))
