"""Structured Streaming jobs.

Every ``start_*`` function takes streaming DataFrames and a target directory, and starts the job or
resumes it from the checkpoint in that directory. With ``until_drained``, the job stops after
processing all available input. Results are independent of arrival order, micro-batch boundaries,
duplicate rows and restarts.

Late data is never dropped, so there is no watermark to bound Spark's state store. Instead, each
micro-batch is reduced first and then merged into tables partitioned by time or by run ID range.
Each batch reads only the partitions it affects.
"""
