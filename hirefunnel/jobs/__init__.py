"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``tracking``, ``job``, ``master_publisher`` and
``fact_history`` as ``<name>.parquet``. Jobs that write do so under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""
