"""Structured Streaming jobs over a landing folder of log files.

Each job reads new Parquet files of the log as they land, keeps its state in
Spark's checkpointed state store, and writes with sinks that are idempotent
per micro-batch, so a restart from the checkpoint neither loses nor repeats
rows.
"""
