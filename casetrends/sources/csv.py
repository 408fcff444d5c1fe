"""Header CSV reading and writing that round-trips values exactly.

Reading: the declared schema is given under the raw export's headers and
``enforceSchema`` is off, so Spark checks every file's header against it and
fails on a missing, extra or misnamed column; the columns are then renamed to
snake_case once. ``inf`` reads as +infinity, an unquoted empty field as NULL,
a quoted empty field as the empty string; leading and trailing white space in
values is kept.

A value may hold line breaks. Spark cannot then tell from the middle of a file where a row begins,
so such a file is read by one task. Before a read, the quotes of every line are counted: where
none is left open, no value spans lines, and large files are split among tasks.

Writing: part files under a folder, replacing earlier output. Spark's writer
trims values by default, so trimming is turned off; timestamps keep their
microseconds; quotes are escaped by doubling, as RFC 4180 has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.sources import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "mode": "FAILFAST",
    "escape": '"',
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "nanValue": "NaN",
    # The parser hands an unquoted empty field over as this marker and Spark reads
    # the marker as NULL, while a quoted empty field stays the empty string.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any line of the files leaves a quote open, so that a value goes on in the next line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             check_header: bool = True, **options: str) -> DataFrame:
    """Read header CSV under ``schema`` (no inference); headers must equal its field names."""
    opts = dict(READ_OPTIONS)
    opts["enforceSchema"] = "false" if check_header else "true"
    opts.update(options)
    if "multiLine" not in opts:
        opts["multiLine"] = str(spans_lines(spark, path)).lower()
    return spark.read.options(**opts).schema(schema).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw export of table ``name``: source headers in, snake_case names out."""
    return read_csv(spark, path, schemas.source_schema(name)).toDF(*schemas.columns(name))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of header CSV part files, replacing earlier output."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_csv`` (headers are ``schema``'s names)."""
    return read_csv(spark, path, schema)
