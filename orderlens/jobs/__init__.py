"""Batch jobs that write tables: loads, reports, merges and marts.

Each job takes its input and output paths as arguments. Each also has a dry-run function that takes
``(spark, store)``, runs the whole job on the store's own data, writes to scratch space instead
of a live table, and returns the job's output.
"""
