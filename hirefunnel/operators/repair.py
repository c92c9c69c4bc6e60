"""Repairing what an appending loader left in the warehouse: repeated slices and split hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.schema import BUCKET_KEY, FACT_COLUMNS

SUMMED = ["disqualified_application", "qualified_application", "conversion", "clicks", "spend_hour"]


def repair_buckets(fact: DataFrame) -> DataFrame:
    """``fact`` with one row for each bucket.

    Rows equal in every column are one load appended twice. The distinct rows of
    a bucket are parts of an hour split over loads: their counts are added up, and
    the mean bid is that of all their clicks. A bucket with one distinct row keeps
    it as it is. Rows without a date or an hour name no bucket and all stay.
    """
    named = F.col("dates").isNotNull() & F.col("hours").isNotNull()
    parts = fact.where(named).select(*FACT_COLUMNS).distinct()
    merged = parts.groupBy(*BUCKET_KEY).agg(
        F.count("*").alias("parts"),
        *[F.sum(c).alias(c) for c in SUMMED],
        F.max("bid_set").alias("bid_set"),
        F.max("updated_at").alias("updated_at"),
        *[F.min(c).alias(c) for c in ("company_id", "sources")],
    )
    mean_bid = F.when(F.col("clicks") != 0, F.col("spend_hour") / F.col("clicks"))
    one = merged.withColumn("bid_set", F.when(F.col("parts") == 1, F.col("bid_set")).otherwise(mean_bid))
    return one.select(*FACT_COLUMNS).unionByName(fact.where(~named).select(*FACT_COLUMNS))


def dates_to_repair(fact: DataFrame) -> list:
    """The dates with a bucket in more than one row."""
    named = fact.where("dates IS NOT NULL AND hours IS NOT NULL")
    repeated = named.groupBy(*BUCKET_KEY).agg(F.count("*").alias("n")).where("n > 1")
    return sorted(r[0] for r in repeated.select("dates").distinct().collect())
