"""Hourly funnel metrics: per-type metrics, their merge, and the fused funnel.

The fused form computes every metric of a bucket in one conditional
aggregate over one scan, instead of one aggregate per event type joined back
together: the same rows, with one shuffle instead of four plus four joins.
Sums of ``when(cond, 1)`` are NULL, not 0, for a bucket with no event of a
type, which is what a full outer join of the per-type metrics leaves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.operators.prepare import LOT, counted_events, with_buckets
from hirefunnel.schema import BUCKET_KEY, CLICK, CONVERSION, ENTITY_KEY, QUALIFIED, UNQUALIFIED

FUNNEL_METRICS = ["bid_set", "clicks", "spend_hour", "conversions", "qualified", "unqualified"]


def _is(t: str):
    return F.col("custom_track") == F.lit(t)


def funnel_aggregate(events: DataFrame) -> DataFrame:
    """One row per bucket with all funnel metrics and two bucket-level times.

    ``bucket_unqualified_at`` is the bucket's latest unqualified event time and
    ``bucket_updated_at`` its latest event time of any type. Every buffer is
    fixed-width, so the aggregate combines map-side before its shuffle and a
    hot bucket never reaches one reducer as raw rows. Events in lots stay where
    they are: a lot holds whole buckets, each no more than an hour of one ad.
    """
    click_bid = F.when(_is(CLICK), F.col("bid"))
    lot = [c for c in events.columns if c == LOT]
    totals = with_buckets(events).groupBy(*lot, *BUCKET_KEY).agg(
        F.sum(F.when(_is(CLICK), 1)).alias("clicks"),
        F.sum(click_bid).alias("spend_hour"),
        F.sum(F.when(_is(CONVERSION), 1)).alias("conversions"),
        F.sum(F.when(_is(QUALIFIED), 1)).alias("qualified"),
        F.sum(F.when(_is(UNQUALIFIED), 1)).alias("unqualified"),
        F.max(F.when(_is(UNQUALIFIED), F.col("event_time"))).alias("bucket_unqualified_at"),
        F.max("event_time").alias("bucket_updated_at"),
    )
    # Every click has a bid, so their mean needs no sums of its own.
    return totals.withColumn("bid_set", F.col("spend_hour") / F.col("clicks"))


def with_freshness(buckets: DataFrame, freshness: str | None = "entity") -> DataFrame:
    """Add ``updated_at`` to aggregated buckets.

    ``"entity"``: the latest unqualified time of the row's entity over the
    input, repeated on all its hours (NULL when it has none). The window runs
    over aggregated buckets, so an entity's partition holds at most one row
    per hour of the data's span. ``"bucket"``: the bucket's own latest event
    time, so a bucket's row depends only on its own events. ``None``: no column.
    """
    out = buckets
    if freshness == "entity":
        entity = Window.partitionBy(*ENTITY_KEY)
        out = out.withColumn("updated_at", F.max("bucket_unqualified_at").over(entity))
    elif freshness == "bucket":
        out = out.withColumn("updated_at", F.col("bucket_updated_at"))
    elif freshness is not None:
        raise ValueError(f"freshness must be 'entity', 'bucket' or None, not {freshness!r}")
    return out.drop("bucket_unqualified_at", "bucket_updated_at")


def hourly_funnel(events: DataFrame, freshness: str | None = "entity") -> DataFrame:
    """The hourly funnel over counted events, under the internal metric names."""
    cols = [*BUCKET_KEY, *FUNNEL_METRICS] + (["updated_at"] if freshness else [])
    return with_freshness(funnel_aggregate(events), freshness).select(*cols)


def _single_type(tracking: DataFrame, event_type: str) -> DataFrame:
    return with_buckets(counted_events(tracking, types=[event_type], keep_jobless=True))


def click_metrics(tracking: DataFrame) -> DataFrame:
    """Clicks, spend and mean bid per bucket, from click events alone; missing ids are 0."""
    return _single_type(tracking, CLICK).groupBy(*BUCKET_KEY).agg(
        F.avg("bid").alias("bid_set"),
        F.count(F.lit(1)).alias("clicks"),
        F.sum("bid").alias("spend_hour"),
    )


def _type_count(tracking: DataFrame, event_type: str, name: str) -> DataFrame:
    return _single_type(tracking, event_type).groupBy(*BUCKET_KEY).agg(F.count(F.lit(1)).alias(name))


def conversion_counts(tracking: DataFrame) -> DataFrame:
    """Conversions per bucket, from conversion events alone."""
    return _type_count(tracking, CONVERSION, "conversions")


def qualified_counts(tracking: DataFrame) -> DataFrame:
    """Qualified applications per bucket, from qualified events alone."""
    return _type_count(tracking, QUALIFIED, "qualified")


def unqualified_counts(tracking: DataFrame) -> DataFrame:
    """Unqualified applications per bucket, from unqualified events alone."""
    return _type_count(tracking, UNQUALIFIED, "unqualified")


def entity_updated_at(tracking: DataFrame) -> DataFrame:
    """Latest unqualified event time per entity; other event types never move it."""
    events = counted_events(tracking, types=[UNQUALIFIED], keep_jobless=True)
    return events.groupBy(*ENTITY_KEY).agg(F.max("event_time").alias("updated_at"))


def merge_metrics(tracking: DataFrame) -> DataFrame:
    """The four per-type bucket metrics combined into one row per bucket.

    Equal to joining click, conversion, qualified and unqualified metrics on
    the bucket key with full outer joins, computed as one fused aggregate.
    """
    events = counted_events(tracking, keep_jobless=True)
    return funnel_aggregate(events).select(*BUCKET_KEY, *FUNNEL_METRICS)


def attach_freshness(tracking: DataFrame) -> DataFrame:
    """Merged bucket metrics with each entity's latest unqualified time on all its rows."""
    events = counted_events(tracking, keep_jobless=True)
    return hourly_funnel(events, freshness="entity")
