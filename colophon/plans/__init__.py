"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job write to a new output directory under ``spark.checkpoint.dir``. To set the
output path or resume a run, call the job in ``colophon.jobs`` or ``colophon.streaming`` directly.
"""
