"""Jobs over the input tables (``jobs``), the report pipelines (``report``), the
merge table behind incremental jobs (``upsert``) and SQL statements of each
job's result used by the tests (``sql``)."""
