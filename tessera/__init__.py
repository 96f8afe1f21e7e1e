"""tessera: property-billing warehouse, change-record loading and document
retrieval jobs written on the Spark DataFrame, SQL and Structured Streaming APIs.

Layout:

- ``tessera.functions``: Column expressions (codes, times, text, tokens, terms).
- ``tessera.operators``: DataFrame-in, DataFrame-out building blocks.
- ``tessera.plans``: whole jobs; each ``*(spark, base)`` function reads the
  source tables under ``base`` and returns its result as a DataFrame.
- ``tessera.sources``: readers and writers (Parquet tables, files, JDBC).
- ``tessera.streaming``: Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
