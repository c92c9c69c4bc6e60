"""Sorting raw log rows into accepted events and a quarantine with a reason.

A row is rejected for the first reason that applies: ``replay`` (a later
copy of a ``create_time`` already seen), ``bad_ts``, ``no_job`` or
``unknown_type``. The accepted rows are exactly the counted events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirefunnel.functions import is_v1_uuid, parse_event_time
from hirefunnel.schema import EVENT_TYPES, TRACKING_COLUMNS

REPLAY, BAD_TS, NO_JOB, UNKNOWN_TYPE = "replay", "bad_ts", "no_job", "unknown_type"
# Copies of one event above this many are expanded across tasks, not in one.
EXPAND_CHUNK = 10_000


def first_copy_reason() -> Column:
    """Why the first copy of an event is rejected, or NULL when it is accepted."""
    return (
        F.when(parse_event_time("ts").isNull(), F.lit(BAD_TS))
        .when(F.col("job_id").isNull(), F.lit(NO_JOB))
        .when(~F.coalesce(F.col("custom_track").isin(*EVENT_TYPES), F.lit(False)), F.lit(UNKNOWN_TYPE))
    )


def uuid_ok() -> Column:
    """Whether ``create_time`` is a canonical version-1 UUID; no effect on the reason."""
    return F.coalesce(is_v1_uuid("create_time"), F.lit(False))


def expand_copies(df: DataFrame, count: str, index: str = "copy") -> DataFrame:
    """One row per copy: a row with ``count = n`` becomes ``n`` rows numbered 0..n-1.

    Ordinary rows expand in place. Rows with more than ``EXPAND_CHUNK`` copies
    are first cut into chunks, the chunks spread over tasks, and only then
    expanded, so one hot event never writes all its copies from one task.
    """
    n = F.col(count)
    small = df.where(n <= EXPAND_CHUNK).withColumn(
        index, F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))
    )
    big = df.where(n > EXPAND_CHUNK)
    last_chunk = F.floor((n - 1) / F.lit(EXPAND_CHUNK)).cast("bigint")
    spread_over = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = big.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk))
    ).repartition(spread_over)
    start = F.col("_chunk") * EXPAND_CHUNK
    end = F.least(start + EXPAND_CHUNK, n) - 1
    spread = chunks.withColumn(index, F.explode(F.sequence(start, end))).drop("_chunk")
    return small.unionByName(spread)


def classify_rows(tracking: DataFrame) -> DataFrame:
    """Every log row once, with its ``reason`` (NULL when accepted) and ``uuid_ok``.

    Copies are identical, so one hash aggregate over whole rows counts each
    event's copies (combining hot copy groups map-side); the first copy gets
    the event's own verdict and the rest are replays.
    """
    events = tracking.select(*TRACKING_COLUMNS).groupBy(*TRACKING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    judged = events.withColumn("first_reason", first_copy_reason()).withColumn("uuid_ok", uuid_ok())
    rows = expand_copies(judged, "copies")
    reason = F.when(F.col("copy") == 0, F.col("first_reason")).otherwise(F.lit(REPLAY))
    return rows.select(*TRACKING_COLUMNS, reason.alias("reason"), "uuid_ok")
