"""Batch jobs and reports over topic tables.

Each public job takes the SparkSession and the folder holding the topic
tables (``<folder>/<topic>_raw.parquet`` and ``consumer_commits.parquet``) and
returns a DataFrame; the lower-level functions they are built from take
DataFrames, so the same logic runs on streams and on other storage.
"""
