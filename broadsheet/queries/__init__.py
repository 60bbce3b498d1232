"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir` and return the output read back
from there. To keep a job's output, call the job in `plans` or `streaming` with your own output directory.
"""
