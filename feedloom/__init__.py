"""feedloom: turn nested retail place feeds with drifting schemas into one clean,
privacy-protected table, as Spark DataFrame jobs.

Layout:

- ``feedloom.schema``      declared schemas of the feeds, key tables and outputs
- ``feedloom.sources``     reading and writing feeds, key tables, published tables
- ``feedloom.functions``   column expressions (blank checks, province ranges, Fernet tokens)
- ``feedloom.operators``   DataFrame -> DataFrame building blocks
- ``feedloom.plans``       the named jobs, each a function of (spark, data folder)
- ``feedloom.streaming``   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
