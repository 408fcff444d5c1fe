"""Declared schemas, the table catalog, CSV and Parquet readers and sinks."""

from casetrends.sources.catalog import Catalog
from casetrends.sources.csv import read_csv, read_csv_output, read_csv_table, write_csv
from casetrends.sources.schemas import TABLE_NAMES, columns, schema, source_headers, source_schema
from casetrends.sources.sinks import read_parquet, write_parquet, write_table

__all__ = [
    "Catalog", "TABLE_NAMES", "columns", "read_csv", "read_csv_output", "read_csv_table",
    "read_parquet", "schema", "source_headers", "source_schema", "write_csv", "write_parquet",
    "write_table",
]
