"""lakesmith: ETL and data-quality operators on Spark DataFrames.

The package is organised by role:

* ``sources``   -- readers for Parquet/JSON/CSV files, JDBC tables and the
  raw tables a pipeline receives;
* ``functions`` -- Column-level helpers (string cleaning, number
  normalisation, ISO timestamps, stream payload decoding, banding rules);
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning,
  filters, aggregates, windows, quality checks, lookups, loads, lake
  checks, error triage, ML);
* ``plans``     -- end-to-end jobs that read the raw tables of a data
  directory and compose the operators;
* ``streaming`` -- Structured Streaming runners (checkpointed micro-batch
  pipelines, stateful rolling statistics, watermarked windows).
"""

__version__ = "0.1.0"
