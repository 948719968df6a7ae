"""tierload: layered, audited ingestion and data-quality jobs on Apache Spark.

Packages:
    functions  Column -> Column building blocks (value rules, keys, JSON, text)
    operators  DataFrame -> DataFrame operators (quality, flattening, de-duplication,
               versioned tables, lookups, audit marks, reports)
    sources    table and file readers and writers
    plans      the load hops and runnable jobs over a folder of tables
    streaming  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
