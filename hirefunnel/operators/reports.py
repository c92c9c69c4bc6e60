"""Recruiting reports over the counted events.

Every report aggregates first and joins after, so a join or a window sees
aggregated rows, never raw events. Counts are 0, not NULL, when a group has
no event of a type; rates are NULL when their divisor is 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.operators.joins import join_lookup
from hirefunnel.schema import CLICK, CONVERSION, ENTITY_KEY, QUALIFIED, UNQUALIFIED


def _is(t: str):
    return F.col("custom_track") == F.lit(t)


def _count(t: str):
    return F.count(F.when(_is(t), 1))


def _applications():
    return F.count(F.when(_is(QUALIFIED) | _is(UNQUALIFIED), 1))


def _spend():
    return F.coalesce(F.sum(F.when(_is(CLICK), F.col("bid"))), F.lit(0).cast("bigint"))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("dates", F.to_date("event_time"))


def daily_job_funnel(events: DataFrame) -> DataFrame:
    """Per job and day: clicks, spend, conversions, applications and the conversion rate."""
    out = _dated(events).groupBy("job_id", "dates").agg(
        _count(CLICK).alias("clicks"),
        _spend().alias("spend"),
        _count(CONVERSION).alias("conversions"),
        _count(QUALIFIED).alias("qualified"),
        _count(UNQUALIFIED).alias("unqualified"),
    )
    return out.withColumn("conversion_rate", _ratio(F.col("conversions"), F.col("clicks")))


def publisher_daily_performance(events: DataFrame) -> DataFrame:
    """Per publisher and day: traffic, spend, mean bid, conversions and applications."""
    out = _dated(events).groupBy("publisher_id", "dates").agg(
        _count(CLICK).alias("clicks"),
        _spend().alias("spend"),
        _count(CONVERSION).alias("conversions"),
        _applications().alias("applications"),
    )
    return out.select(
        "publisher_id",
        "dates",
        "clicks",
        "spend",
        _ratio(F.col("spend"), F.col("clicks")).alias("mean_bid"),
        "conversions",
        "applications",
    )


def campaign_daily_funnel(events: DataFrame) -> DataFrame:
    """Per campaign the event carries, and day: the four funnel counts and spend."""
    return _dated(events).groupBy("campaign_id", "dates").agg(
        _count(CLICK).alias("clicks"),
        _count(CONVERSION).alias("conversions"),
        _count(QUALIFIED).alias("qualified"),
        _count(UNQUALIFIED).alias("unqualified"),
        _spend().alias("spend"),
    )


def cost_per_application(events: DataFrame) -> DataFrame:
    """Per job over the whole log: spend per application and per qualified application."""
    out = events.groupBy("job_id").agg(
        _spend().alias("spend"),
        _applications().alias("applications"),
        _count(QUALIFIED).alias("qualified"),
    )
    return out.withColumn(
        "cost_per_application", _ratio(F.col("spend"), F.col("applications"))
    ).withColumn("cost_per_qualified", _ratio(F.col("spend"), F.col("qualified")))


def publisher_conversion_rates(events: DataFrame) -> DataFrame:
    """Per publisher over the whole log: funnel counts, conversion and qualification rates."""
    out = events.groupBy("publisher_id").agg(
        _count(CLICK).alias("clicks"),
        _count(CONVERSION).alias("conversions"),
        _count(QUALIFIED).alias("qualified"),
        _count(UNQUALIFIED).alias("unqualified"),
    )
    return out.withColumn(
        "conversion_rate", _ratio(F.col("conversions"), F.col("clicks"))
    ).withColumn(
        "qualified_rate",
        _ratio(F.col("qualified"), F.col("qualified") + F.col("unqualified")),
    )


def hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Traffic and applications by hour of day, with each hour's share of all clicks.

    The share's total is a window over at most 24 aggregated rows.
    """
    out = events.groupBy(F.hour("event_time").alias("hours")).agg(
        _count(CLICK).alias("clicks"), _applications().alias("applications")
    )
    total = F.sum("clicks").over(Window.partitionBy())
    return out.withColumn("click_share", _ratio(F.col("clicks"), total))


def top_jobs_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked jobs of each day; ties go to the smaller job id.

    Spark plans ``row_number() <= k`` with a partial per-partition top-k before
    the shuffle by date, so a day's partition receives at most ``k`` rows per
    upstream task, however many jobs were clicked that day.
    """
    daily = (
        _dated(events.where(_is(CLICK)))
        .groupBy("dates", "job_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    order = Window.partitionBy("dates").orderBy(F.col("clicks").desc(), F.col("job_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("dates", F.col("rank").cast("int").alias("rank"), "job_id", "clicks")


def rolling_7day_job_clicks(events: DataFrame) -> DataFrame:
    """Per job and clicked day: that day's clicks and the sum over it and the six days before.

    The range window runs over one row per job and day, so a job's partition
    is bounded by the days in the data's span.
    """
    daily = (
        _dated(events.where(_is(CLICK)))
        .groupBy("job_id", "dates")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    week = Window.partitionBy("job_id").orderBy(F.unix_date("dates")).rangeBetween(-6, 0)
    return daily.withColumn("clicks_7d", F.sum("clicks").over(week))


def funnel_rollup(events: DataFrame, job: DataFrame) -> DataFrame:
    """Funnel totals by company, campaign and publisher, with subtotals and a grand total.

    The sums equal those over the hourly fact's rows, so events are first
    reduced to one row per job, campaign and publisher; only that reduced set
    meets the company lookup and the rollup's expansion.
    """
    per_job = events.groupBy("job_id", "campaign_id", "publisher_id").agg(
        _count(CLICK).alias("clicks"),
        _count(CONVERSION).alias("conversions"),
        _count(QUALIFIED).alias("qualified"),
        _count(UNQUALIFIED).alias("unqualified"),
        _spend().alias("spend"),
    )
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    enriched = join_lookup(per_job, companies, "job_id", "left")
    rolled = enriched.rollup("company_id", "campaign_id", "publisher_id").agg(
        F.grouping_id().alias("gid"),
        *[F.sum(c).alias(c) for c in ("clicks", "conversions", "qualified", "unqualified", "spend")],
    )
    level = (F.lit(3) - F.bit_count("gid")).cast("int")
    return rolled.select(
        level.alias("level"),
        "company_id",
        "campaign_id",
        "publisher_id",
        "clicks",
        "conversions",
        "qualified",
        "unqualified",
        "spend",
    )


def idle_jobs(events: DataFrame, job: DataFrame) -> DataFrame:
    """Jobs of the dimension with no counted event at all."""
    active = events.select("job_id").distinct()
    return (
        job.select(F.col("id").alias("job_id"), "company_id", "created_at")
        .join(active, "job_id", "left_anti")
    )


def company_daily_spend(events: DataFrame, job: DataFrame) -> DataFrame:
    """Per hiring company and day: clicks, spend, applications and the number of jobs clicked.

    Events are reduced to one row per job and day before the company lookup,
    which also makes ``jobs_clicked`` a plain count of rows with clicks.
    """
    per_job = _dated(events).groupBy("job_id", "dates").agg(
        _count(CLICK).alias("clicks"),
        _spend().alias("spend"),
        _applications().alias("applications"),
    )
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    enriched = join_lookup(per_job, companies, "job_id", "left")
    return enriched.groupBy("company_id", "dates").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("applications").alias("applications"),
        F.count(F.when(F.col("clicks") > 0, 1)).alias("jobs_clicked"),
    )


def entity_last_seen(events: DataFrame) -> DataFrame:
    """Per entity: latest event of any funnel type, latest click, latest unqualified event."""
    return events.groupBy(*ENTITY_KEY).agg(
        F.max("event_time").alias("last_event_time"),
        F.max(F.when(_is(CLICK), F.col("event_time"))).alias("last_click_time"),
        F.max(F.when(_is(UNQUALIFIED), F.col("event_time"))).alias("last_unqualified_time"),
    )


def publisher_quality_score(events: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Per publisher: applications, raw and smoothed qualification rate, and its rank.

    A site with three applications and three qualified ones is not better
    than a site with three thousand at 90%. Each publisher's rate is shrunk
    toward the rate over all publishers, as if it had ``prior_strength``
    extra applications at that rate, so small sites rank by evidence. The
    overall rate is one more aggregate over the per-publisher rows.
    """
    per_pub = events.groupBy("publisher_id").agg(
        _applications().alias("applications"), _count(QUALIFIED).alias("qualified")
    ).where(F.col("applications") > 0)
    everyone = Window.partitionBy()
    overall = F.sum("qualified").over(everyone) / F.sum("applications").over(everyone)
    scored = per_pub.withColumn("overall_rate", overall).withColumn(
        "smoothed_rate",
        (F.col("qualified") + F.lit(prior_strength) * F.col("overall_rate"))
        / (F.col("applications") + F.lit(prior_strength)),
    )
    rank = Window.orderBy(F.col("smoothed_rate").desc(), F.col("publisher_id").asc())
    return scored.select(
        "publisher_id",
        "applications",
        "qualified",
        _ratio(F.col("qualified"), F.col("applications")).alias("qualified_rate"),
        "smoothed_rate",
        F.row_number().over(rank).cast("int").alias("rank"),
    )


def campaign_daily_pacing(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per campaign and day with spend: the day's spend beside its trailing daily average.

    ``pace`` is the day's spend over the mean daily spend of the
    ``window_days`` days before it (days without spend count 0), NULL when
    those days had no spend. Values well above 1 flag campaigns burning
    budget faster than usual.
    """
    daily = (
        _dated(events.where(_is(CLICK)))
        .groupBy("campaign_id", "dates")
        .agg(F.sum("bid").alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    before = Window.partitionBy("campaign_id").orderBy(F.unix_date("dates")).rangeBetween(-window_days, -1)
    trailing = F.coalesce(F.sum("spend").over(before), F.lit(0).cast("bigint")) / F.lit(float(window_days))
    return daily.withColumn("trailing_daily_spend", trailing).withColumn(
        "pace", _ratio(F.col("spend"), F.col("trailing_daily_spend"))
    )
