"""Dropping replayed events from the log stream.

The deduplication state keeps every key seen, with no watermark, because a
replay can come a day after its first copy and no event may be dropped for
lateness. The Parquet file sink commits each micro-batch's files through
its metadata log, so every first copy is appended exactly once.
"""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.schema import TRACKING_COLUMNS
from hirefunnel.streaming.hourly_fact import DEFAULT_TRIGGER, read_log_stream, state_partitions, use_rocksdb_state


def first_copies(stream: DataFrame) -> DataFrame:
    """Each ``create_time`` (exact text) once, with that row's columns unchanged."""
    return stream.dropDuplicates(["create_time"]).select(*TRACKING_COLUMNS)


def start_dedup_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
):
    """Append each event's first copy to the Parquet table at ``output``."""
    use_rocksdb_state(spark)
    stream = (
        first_copies(read_log_stream(spark, landing, max_files_per_trigger))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
    )
    with state_partitions(spark):
        return stream.start()
