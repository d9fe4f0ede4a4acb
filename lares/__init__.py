"""lares: a PySpark engine for property-listing data.

It turns fetched listing pages into daily landing rows, loads them into
layered Parquet tables (raw, context, trust), parses Portuguese feature text
into typed attributes with native Spark expressions, keeps a de-duplicated
price history, attaches coordinates incrementally and returns the listings
that fit buyers' profiles.

Packages:

- ``lares.functions``: column functions (text parsers, list text, JSON and
  geometry helpers) and the single-pass HTML reader used inside tasks.
- ``lares.operators``: DataFrame -> DataFrame steps (cleaning, geocoding,
  recommendation, page extraction, joins).
- ``lares.sources``: CSV and Parquet scans and sinks for each layer.
- ``lares.plans``: the layer builds (landing, raw, context, trust) and the
  daily refresh.
- ``lares.streaming``: incremental file ingestion with checkpoints.
- ``lares.jobs``: ready-made jobs of ``(spark, tables_dir)`` over a folder of
  input tables.
"""

__version__ = "0.1.0"
