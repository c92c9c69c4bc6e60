"""Reporting, data-quality, mark and generator jobs over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import uuid_v1_time
from hirefunnel.operators import approx, attribution, audience, forecast, marks, model, quality, reports, synthetic
from hirefunnel.operators.prepare import counted_events
from hirefunnel.schema import CLICK, EVENT_TYPES, QUALIFIED, UNQUALIFIED
from hirefunnel.sources.session import use_utc
from hirefunnel.sources.tables import read_fact_history, read_job, read_publishers, read_tracking, read_visitors


def _events(spark: SparkSession, data_dir: str, types=EVENT_TYPES) -> DataFrame:
    """The counted events of ``types``; a filter on the type after their dedup would not reach the scan."""
    use_utc(spark)
    return counted_events(read_tracking(spark, data_dir), types)


def daily_job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and day: clicks, spend, conversions, applications and conversion rate."""
    return reports.daily_job_funnel(_events(spark, data_dir))


def publisher_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and day: traffic, spend, mean bid and applications."""
    return reports.publisher_daily_performance(_events(spark, data_dir))


def campaign_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign (as the event carries it) and day: funnel counts and spend."""
    return reports.campaign_daily_funnel(_events(spark, data_dir))


def cost_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: spend per application and per qualified application."""
    return reports.cost_per_application(_events(spark, data_dir))


def publisher_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: conversion and qualification rates over the whole log."""
    return reports.publisher_conversion_rates(_events(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and applications by hour of day, with each hour's click share."""
    return reports.hour_of_day_profile(_events(spark, data_dir))


def top_jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-clicked jobs of each day."""
    return reports.top_jobs_per_day(_events(spark, data_dir, [CLICK]))


def rolling_7day_job_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and clicked day: clicks and the seven-day rolling sum."""
    return reports.rolling_7day_job_clicks(_events(spark, data_dir, [CLICK]))


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel totals by company, campaign and publisher with subtotals and a grand total."""
    return reports.funnel_rollup(_events(spark, data_dir), read_job(spark, data_dir))


def idle_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs of the dimension with no counted event."""
    return reports.idle_jobs(_events(spark, data_dir), read_job(spark, data_dir))


def company_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and day: clicks, spend, applications and jobs clicked."""
    return reports.company_daily_spend(_events(spark, data_dir), read_job(spark, data_dir))


def entity_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, publisher, campaign and group: last event, last click, last unqualified event."""
    return reports.entity_last_seen(_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: how late events reach the log."""
    use_utc(spark)
    return quality.late_event_report(read_tracking(spark, data_dir))


def orphan_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events naming jobs missing from the job dimension, per such job."""
    use_utc(spark)
    return quality.orphan_job_events(read_tracking(spark, data_dir), read_job(spark, data_dir))


def unknown_publisher_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from publishers missing from the publisher dimension, per such id."""
    use_utc(spark)
    return quality.unknown_publisher_events(
        read_tracking(spark, data_dir), read_publishers(spark, data_dir)
    )


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mix of event types exactly as stored."""
    use_utc(spark)
    return quality.event_type_mix(read_tracking(spark, data_dir))


def click_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher hours with clicks far above the publisher's own hourly norm."""
    return quality.click_spike_detection(_events(spark, data_dir, [CLICK]))


def fact_duplicate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse buckets stored more than once, with their distinct versions."""
    use_utc(spark)
    return quality.fact_duplicate_buckets(read_fact_history(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily warehouse totals beside totals recomputed from the log."""
    return quality.fact_reconciliation(read_fact_history(spark, data_dir), _events(spark, data_dir))


def source_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's latest parsable event time."""
    use_utc(spark)
    return marks.source_mark(read_tracking(spark, data_dir))


def target_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's latest updated_at, or the early default."""
    use_utc(spark)
    return marks.target_mark(read_fact_history(spark, data_dir))


def has_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marks and whether the log is newer than the warehouse."""
    use_utc(spark)
    return marks.load_decision(read_tracking(spark, data_dir), read_fact_history(spark, data_dir))


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct publisher ids of the publisher dimension."""
    return synthetic.distinct_publishers(read_publishers(spark, data_dir))


def value_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's value pools with their draw weights."""
    return synthetic.value_pools(read_job(spark, data_dir), read_publishers(spark, data_dir))


def synthetic_events(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    seed: int = 42,
    start: str = "2026-05-04 00:00:00",
    step: int = 1_000_000,
) -> DataFrame:
    """A synthetic log; by default as many rows as the real log holds."""
    use_utc(spark)
    if n is None:
        n = read_tracking(spark, data_dir).count()
    return synthetic.synthetic_events(
        spark, read_job(spark, data_dir), read_publishers(spark, data_dir), n, seed, start, step
    )


def approx_distinct_publishers_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: events and an approximate count of distinct publishers."""
    return approx.approx_distinct_publishers_per_job(_events(spark, data_dir))


def approx_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: approximate median and 95th percentile of hourly clicks."""
    return approx.approx_click_quantiles(_events(spark, data_dir, [CLICK]))


def approx_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten publishers with the most clicks."""
    return approx.approx_top_publishers(_events(spark, data_dir, [CLICK]))


def sampled_daily_funnel(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Daily funnel estimates from a reproducible Bernoulli sample of events."""
    return approx.sampled_daily_funnel(_events(spark, data_dir), fraction, seed)


def hourly_click_forecast(
    spark: SparkSession, data_dir: str, as_of: str | None = None, half_life_days: float = 7.0
) -> DataFrame:
    """Next-24-hour click forecast per job, made as of the log's latest arrival time by default."""
    use_utc(spark)
    if as_of is None:
        latest = F.max(uuid_v1_time("create_time")).cast("string")
        as_of = read_tracking(spark, data_dir).agg(latest).first()[0]
    return forecast.hourly_click_forecast(_events(spark, data_dir, [CLICK]), as_of, half_life_days)


def qualified_application_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with its learned chance of being qualified; a held-out fifth is marked."""
    return model.fit_and_score(_events(spark, data_dir, [QUALIFIED, UNQUALIFIED]), read_job(spark, data_dir))


def publisher_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: smoothed qualification rate and rank."""
    return reports.publisher_quality_score(_events(spark, data_dir, [QUALIFIED, UNQUALIFIED]))


def campaign_daily_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and day: spend beside its trailing daily average."""
    return reports.campaign_daily_pacing(_events(spark, data_dir, [CLICK]))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: traffic, spend and the applications of visitors who clicked its ads last."""
    events = _events(spark, data_dir, attribution.ATTRIBUTED_TYPES)
    return attribution.last_click_attribution(events, read_visitors(spark, data_dir))


def job_funnel_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: the median time from a visitor's click to their application within a day."""
    events = _events(spark, data_dir, attribution.ATTRIBUTED_TYPES)
    return attribution.job_funnel_latency(events, read_visitors(spark, data_dir))


def publisher_hourly_bot_bursts(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Publisher hours in which one campaign and job draws far more clicks than usual."""
    return quality.publisher_hourly_bot_bursts(_events(spark, data_dir, [CLICK]), factor)


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and day: its different visitors that day, in the last seven days, and so far."""
    return audience.campaign_reach(_events(spark, data_dir, [CLICK]), read_visitors(spark, data_dir))


def company_click_invoices(spark: SparkSession, data_dir: str, window_seconds: int = audience.CHARGE_SECONDS) -> DataFrame:
    """Per company and month: clicks, those free as repeats, and what the others cost."""
    events = _events(spark, data_dir, [CLICK])
    return audience.company_click_invoices(events, read_visitors(spark, data_dir), read_job(spark, data_dir), window_seconds)


def job_recommendation_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each job, the ``k`` other jobs that its visitors also click most."""
    return audience.job_recommendation_pairs(_events(spark, data_dir, [CLICK]), read_visitors(spark, data_dir), k)
