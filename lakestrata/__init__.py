"""lakestrata: layered data-lake ETL and analytics as plain Spark DataFrame jobs.

Subpackages:
  sources    declared schemas, file readers and versioned Parquet tables
  functions  column expressions (redaction, flags, fingerprints, time parsing)
  operators  DataFrame-to-DataFrame building blocks (merges, history, pivots, checks, layouts)
  plans      the end-to-end pipelines: racing feed, complaint records, control tables, chat data
  streaming  file-stream ingestion and running totals

``jobs`` holds one runnable job per report or load, each taking ``(spark, root)``;
``python -m lakestrata`` runs one of them from the command line; ``sql`` states in DuckDB
SQL what each job returns.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs", "sql"]
