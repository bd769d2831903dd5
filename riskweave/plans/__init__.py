"""Runnable jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
output (CSV exports, labelled tables, models, streams) write under a fresh
folder inside ``spark.checkpoint.dir`` unless the lower-level functions they
wrap are called with explicit paths.
"""
