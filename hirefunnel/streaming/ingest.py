"""Continuous validation of incoming log rows into a clean table and a quarantine.

A replay is recognised against every key accepted or rejected in earlier
micro-batches, which are kept in a key table. All three outputs (clean,
quarantine, keys) are partitioned by micro-batch id and written with dynamic
partition overwrite, so a micro-batch replayed after a failure rewrites its
own partitions and nothing else. The key table is also partitioned by the
arrival date inside each key: a replay carries its first copy's key, so a
micro-batch only reads the keys of the arrival days it holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import parse_event_time, uuid_v1_time
from hirefunnel.operators.prepare import default_bid
from hirefunnel.operators.validation import REPLAY, expand_copies, first_copy_reason, uuid_ok
from hirefunnel.schema import DEFAULTED_IDS, TRACKING_COLUMNS
from hirefunnel.streaming.hourly_fact import DEFAULT_TRIGGER, read_log_stream

BATCH_COLUMN = "batch_id"


ARRIVAL_COLUMN = "arrival_date"


def _write_batch(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partitions, BATCH_COLUMN
    ).parquet(path)


def _earlier_keys(
    spark: SparkSession, keys_path: str, batch_id: int, days: list
) -> DataFrame | None:
    try:
        keys = spark.read.parquet(keys_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    arrival = F.col(ARRIVAL_COLUMN).isin([d for d in days if d is not None])
    if None in days:
        arrival = arrival | F.col(ARRIVAL_COLUMN).isNull()
    return keys.where(arrival & (F.col(BATCH_COLUMN) < batch_id)).select("create_time")


def validate_batch(spark: SparkSession, rows: DataFrame, batch_id: int, out: str) -> None:
    """Classify one micro-batch against earlier keys and write its three outputs."""
    events = (
        rows.select(*TRACKING_COLUMNS)
        .groupBy(*TRACKING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn(ARRIVAL_COLUMN, F.to_date(uuid_v1_time("create_time")))
    ).persist()
    cached = events
    # One value per arrival day in the micro-batch: a short list.
    days = [r[0] for r in events.select(ARRIVAL_COLUMN).distinct().collect()]
    earlier = _earlier_keys(spark, f"{out}/keys", batch_id, days)
    if earlier is not None:
        seen = earlier.distinct().withColumn("seen", F.lit(True))
        events = events.join(seen, "create_time", "left")
    else:
        events = events.withColumn("seen", F.lit(None).cast("boolean"))
    judged = events.withColumn("first_reason", first_copy_reason()).withColumn("uuid_ok", uuid_ok())
    judged = judged.persist()
    try:
        expanded = expand_copies(judged, "copies")
        replay = F.coalesce(F.col("seen"), F.lit(False)) | (F.col("copy") > 0)
        reason = F.when(replay, F.lit(REPLAY)).otherwise(F.col("first_reason"))
        verdicts = expanded.select(*TRACKING_COLUMNS, reason.alias("reason"), "uuid_ok").withColumn(
            BATCH_COLUMN, F.lit(batch_id)
        )
        _write_batch(verdicts.where(F.col("reason").isNotNull()), f"{out}/quarantine")
        accepted = verdicts.where(F.col("reason").isNull())
        _write_batch(
            accepted.select(
                "create_time",
                parse_event_time("ts").alias("event_time"),
                "job_id",
                "custom_track",
                default_bid(F.col("custom_track"), F.col("bid")).alias("bid"),
                *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in DEFAULTED_IDS],
                "uuid_ok",
                BATCH_COLUMN,
            ),
            f"{out}/clean_events",
        )
        new_keys = judged.where(~F.coalesce(F.col("seen"), F.lit(False))).select(
            "create_time", ARRIVAL_COLUMN, F.lit(batch_id).alias(BATCH_COLUMN)
        )
        # Otherwise every task would write a file for every arrival day.
        _write_batch(new_keys.hint("rebalance", ARRIVAL_COLUMN), f"{out}/keys", ARRIVAL_COLUMN)
    finally:
        judged.unpersist()
        cached.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
):
    """Validate log files landing under ``landing`` into ``out``/clean_events and ``out``/quarantine."""
    return (
        read_log_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: validate_batch(spark, df, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """Every row's ``create_time``, ``reason`` (NULL when accepted) and ``uuid_ok``."""
    q = spark.read.parquet(f"{out}/quarantine").select("create_time", "reason", "uuid_ok")
    c = spark.read.parquet(f"{out}/clean_events").select(
        "create_time", F.lit(None).cast("string").alias("reason"), "uuid_ok"
    )
    return q.unionByName(c)
