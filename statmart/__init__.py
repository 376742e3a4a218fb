"""statmart: Spark jobs for periodic payment statistics.

The library loads fetched CSV extract lines and JSON code lists into typed lake
tables, computes the dashboard marts (totals over time, shares of total,
country rankings) and a set of series, quality and revision reports, and
publishes tables through verified, restart-safe writes.

Layout:

* ``schema``     declared columns, types and missing-value spellings
* ``functions``  column expressions (missing values, shares, periods, typed text)
* ``sources``    readers: lake tables, CSV extracts, URL lists, code-list JSON
* ``sinks``      verified, versioned table replacement
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the queries and jobs, each a function of (spark, tables_dir)
* ``streaming``  Structured Streaming versions of ingestion and marts
"""

__version__ = "0.1.0"
