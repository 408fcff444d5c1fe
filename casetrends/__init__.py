"""casetrends: PySpark jobs for geographic case-count time series.

Packages: ``sources`` (schemas, catalog, readers and sinks), ``functions``
(column expressions), ``operators`` (DataFrame transforms), ``plans`` (jobs
over the input tables, report pipelines, the merge table) and ``streaming``
(Structured Streaming jobs that keep report tables current).
"""

__version__ = "0.1.0"
