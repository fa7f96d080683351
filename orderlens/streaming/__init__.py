"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Each job is a class with ``start`` and ``read``. It has a matching backfill function that takes
``(spark, store)``, replays the store's history through the job and returns the final table.
"""
