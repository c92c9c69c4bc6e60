"""Approximate and sampled funnel figures, in bounded memory at any scale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.schema import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED

HASH_SPACE = float(1 << 53)


def approx_distinct_publishers_per_job(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per job: exact event count and a HyperLogLog++ estimate of its distinct publishers.

    A sketch takes about 13 KB at the default error, so a task that held one for
    every job would need gigabytes. Here events are first counted per job and
    publisher, and each task then works through its jobs one sketch at a time.
    """
    pairs = events.groupBy("job_id", "publisher_id").agg(F.count(F.lit(1)).alias("_n"))
    job = Window.partitionBy("job_id")
    per_job = pairs.select(
        "job_id",
        F.sum("_n").over(job).alias("events"),
        F.approx_count_distinct("publisher_id", rsd).over(job).cast("double").alias("publishers"),
        F.row_number().over(job.orderBy("publisher_id")).alias("_row"),
    )
    return per_job.where("_row = 1").drop("_row")


def approx_click_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: hours with clicks, and approximate median and 95th percentile of hourly clicks.

    ``percentile_approx`` keeps a bounded quantile sketch per job and merges
    the sketches map-side, so a busy job is never gathered as raw rows.
    """
    hourly = (
        events.where(F.col("custom_track") == F.lit(CLICK))
        .groupBy("job_id", F.to_date("event_time"), F.hour("event_time"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    q = hourly.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("hours_with_clicks"),
        F.percentile_approx("clicks", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "job_id",
        "hours_with_clicks",
        F.col("q")[0].alias("p50_clicks"),
        F.col("q")[1].alias("p95_clicks"),
    )


def approx_top_publishers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` publishers with the most clicks, ties to the smaller id.

    Counts are exact: the per-publisher aggregate combines map-side, so each
    task holds one counter per publisher it sees, and the final top-k keeps
    only ``k`` rows per partition before the last step.
    """
    counts = (
        events.where(F.col("custom_track") == F.lit(CLICK))
        .groupBy("publisher_id")
        .agg(F.count(F.lit(1)).alias("est_clicks"))
    )
    top = counts.orderBy(F.col("est_clicks").desc(), F.col("publisher_id").asc()).limit(k)
    order = Window.orderBy(F.col("est_clicks").desc(), F.col("publisher_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "publisher_id", "est_clicks"
    )


def sample_events(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each event kept independently with probability ``fraction``.

    The coin is a hash of ``create_time`` and the seed, so the same seed picks
    the same events whatever the partitioning or the run.
    """
    h = F.pmod(F.xxhash64(F.col("create_time"), F.lit(seed)), F.lit(1 << 53)) / F.lit(HASH_SPACE)
    return events.where(h < F.lit(fraction))


def sampled_daily_funnel(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per day: clicks, conversions and applications estimated from a Bernoulli sample."""
    kept = sample_events(events, fraction, seed)

    def est(cond):
        return (F.count(F.when(cond, 1)) / F.lit(fraction)).alias

    ct = F.col("custom_track")
    return kept.groupBy(F.to_date("event_time").alias("dates")).agg(
        est(ct == CLICK)("est_clicks"),
        est(ct == CONVERSION)("est_conversions"),
        est(ct.isin(QUALIFIED, UNQUALIFIED))("est_applications"),
    )
