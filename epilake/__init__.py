"""epilake: public-health feeds to analysis-ready tables, on Spark.

The package reads the raw county and state feeds (cases, tests, forecasts,
populations, poverty, education, polls and demographics), types and
normalises them, maintains Parquet lake tables through overwrites, schema
evolution and keyed upserts, loads a small star schema with a date dimension
and quality gates, and answers trend and per-capita questions.

Everything is a plain function over DataFrames and Columns; nothing wraps a
DataFrame.  Sub-packages:

- ``functions``: column expressions (area codes, dates, calendar parts).
- ``sources``: file scans, listings and lake-table reads.
- ``sinks``: lake-table writes, upserts, exports and warehouse loads.
- ``operators``: relational helpers, revisions, quality gates and analytics.
- ``plans``: the named jobs, each a function of (spark, feed_dir).
- ``streaming``: continuous ingestion of the cases feed.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
