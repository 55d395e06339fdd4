"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. A query that runs a job writes to a new
path in the shared scratch directory, which lasts until the application ends. To keep a job's
output, call the job directly with your own target path.
"""
