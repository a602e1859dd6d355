"""End-to-end jobs. Each public job function takes ``(spark, root)`` where
``root`` is a folder holding one Parquet folder per input table, and
returns a DataFrame."""
