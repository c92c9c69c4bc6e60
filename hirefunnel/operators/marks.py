"""High-water marks: how far the log reaches, how far the warehouse has loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.functions import parse_event_time
from hirefunnel.schema import EARLY_MARK


def source_mark(tracking: DataFrame) -> DataFrame:
    """One row: the latest parsable event time over every log row; NULL for an empty log."""
    return tracking.agg(F.max(parse_event_time("ts")).alias("source_mark"))


def target_mark(fact: DataFrame, default: str = EARLY_MARK) -> DataFrame:
    """One row: the warehouse's latest ``updated_at``, or ``default`` when it has none."""
    return fact.agg(
        F.coalesce(F.max("updated_at"), F.lit(default).cast("timestamp")).alias("target_mark")
    )


def load_decision(tracking: DataFrame, fact: DataFrame, default: str = EARLY_MARK) -> DataFrame:
    """One row: both marks and whether the log is strictly newer than the warehouse.

    Both marks come from one aggregate over the union of the two inputs'
    single columns, so no join is needed. A NULL source mark means no new data.
    """
    src = tracking.select(
        parse_event_time("ts").alias("s"), F.lit(None).cast("timestamp").alias("t")
    )
    tgt = fact.select(F.lit(None).cast("timestamp").alias("s"), F.col("updated_at").alias("t"))
    marks = src.unionByName(tgt).agg(
        F.max("s").alias("source_mark"),
        F.coalesce(F.max("t"), F.lit(default).cast("timestamp")).alias("target_mark"),
    )
    newer = F.coalesce(F.col("source_mark") > F.col("target_mark"), F.lit(False))
    return marks.withColumn("has_new_data", newer)
