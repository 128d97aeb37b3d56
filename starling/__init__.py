"""starling: turn raw tabular records into analysis-ready data with Spark.

The library is a set of DataFrame -> DataFrame functions and Column
expressions:

* ``starling.functions`` - column expressions: lenient and strict timestamp
  parsing, money-range parsing, text normalisation, numeric coercion.
* ``starling.sources`` - CSV lines, CSV files, JSON records, Parquet tables,
  JDBC databases and load guards.
* ``starling.operators`` - cleaning (imputation, de-duplication), star-schema
  modelling (dimensions, surrogate keys, null-safe key resolution, key checks),
  exact and approximate profiling.
* ``starling.plans`` - the road-crash pipeline built from those pieces: ingest,
  clean, star load, daily run, and the reports over the result.
* ``starling.streaming`` - Structured Streaming versions of ingestion and
  running counts.
"""

__version__ = "0.1.0"
