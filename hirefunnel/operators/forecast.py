"""Forecasting each job's clicks for the next 24 hours from its hourly history.

The forecast for an hour is the job's mean clicks at that hour of day over its
whole history, a day counting half as much as one ``half_life_days`` later: a
seasonal average that follows the daily cycle and the recent level, and that
still knows jobs whose last click is long ago. It is all one aggregate and one
join; no job's history is gathered anywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirefunnel.schema import CLICK

HORIZON_HOURS = 24
DAY_SECONDS = 86400


def forecast_start(as_of) -> Column:
    """The first whole hour after ``as_of``, a UTC time or its text."""
    return F.date_trunc("hour", F.lit(as_of).cast("timestamp")) + F.expr("INTERVAL 1 HOUR")


def hourly_click_forecast(events: DataFrame, as_of, half_life_days: float = 7.0) -> DataFrame:
    """Per job that ever had a click: expected clicks in each of the next 24 hours.

    A job's mean covers the days since its first click. Clicks after ``as_of``
    (such as times a clock put in the future) add nothing, but their jobs are
    forecast too; hours of day without clicks forecast 0.
    """
    start = forecast_start(as_of)
    days_ago = F.floor((F.unix_timestamp(start) - F.unix_timestamp("event_time")) / DAY_SECONDS)
    past = F.col("event_time") <= F.lit(as_of).cast("timestamp")
    fade = lambda days: F.pow(F.lit(0.5), days / F.lit(half_life_days))
    per_hod = (
        events.where(F.col("custom_track") == F.lit(CLICK))
        .groupBy("job_id", F.hour("event_time").alias("hod"))
        .agg(F.coalesce(F.sum(F.when(past, fade(days_ago))), F.lit(0.0)).alias("weight"), F.max(F.when(past, days_ago)).alias("oldest"))
    )
    days = F.coalesce(F.col("oldest") + 1, F.lit(1))
    jobs = per_hod.groupBy("job_id").agg(F.max("oldest").alias("oldest"))
    horizon = (
        jobs.select("job_id", ((1 - fade(days)) / (1 - fade(F.lit(1.0)))).alias("all_days"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS - 1))))
        .withColumn("forecast_hour", start + F.make_dt_interval(hours=F.col("step")))
        .withColumn("hod", F.hour("forecast_hour"))
    )
    return horizon.join(per_hod.drop("oldest"), ["job_id", "hod"], "left").select(
        "job_id", "forecast_hour", F.coalesce(F.col("weight") / F.col("all_days"), F.lit(0.0)).alias("expected_clicks")
    )
