"""Reports on the visitors behind clicks: whom a campaign reached, what a company owes, which jobs go together.

A few visitors are machines that click for weeks or on a large share of all jobs,
so no task here gathers one visitor's clicks. Events without a known visitor stay
out of every per-visitor step.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.functions import event_date
from hirefunnel.operators.attribution import MICROS, with_visitors
from hirefunnel.operators.joins import join_lookup
from hirefunnel.schema import CLICK

REACH_DAYS = 7
CHARGE_SECONDS = 24 * 3600
BUSY_JOBS = 200


def _clicks(events: DataFrame, visitors: DataFrame) -> DataFrame:
    return with_visitors(events.where(F.col("custom_track") == CLICK), visitors)


def campaign_reach(events: DataFrame, visitors: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """Per campaign and clicked date: its different visitors on that date, in the last ``days`` days, and so far.

    A visitor enters the trailing count on a date they clicked and leaves it
    ``days`` days after their last click, so each figure is a running sum of
    arrivals and departures, and no visitor is counted again for every day.
    """
    by_day = _clicks(events, visitors).select("campaign_id", event_date("event_time").alias("dates"), "visitor_id").distinct()
    visits = Window.partitionBy("campaign_id", "visitor_id").orderBy("dates")
    known = F.col("visitor_id").isNotNull()
    before, after = F.lag("dates").over(visits), F.lead("dates").over(visits)
    by_day = by_day.withColumns(
        {
            "visitors": known.cast("long"),
            "new": (known & before.isNull()).cast("long"),
            "enters": (known & (before.isNull() | (F.date_diff("dates", before) >= days))).cast("long"),
            "leaves": (known & (after.isNull() | (F.date_diff(after, "dates") >= days))).cast("long"),
        }
    )
    none = F.lit(0).cast("long")
    arrival = F.struct("dates", F.lit(True).alias("clicked"), "visitors", "new", F.col("enters").alias("change"))
    departure = F.struct(F.date_add("dates", days).alias("dates"), F.lit(False).alias("clicked"), none.alias("visitors"), none.alias("new"), (-F.col("leaves")).alias("change"))
    moves = by_day.select("campaign_id", F.inline(F.array(arrival, departure)))
    daily = moves.groupBy("campaign_id", "dates").agg(
        F.bool_or("clicked").alias("clicked"), *[F.sum(c).alias(c) for c in ("visitors", "new", "change")]
    )
    so_far = Window.partitionBy("campaign_id").orderBy("dates")
    totals = daily.withColumns({"visitors_7d": F.sum("change").over(so_far), "visitors_to_date": F.sum("new").over(so_far)})
    return totals.where("clicked").select("campaign_id", "dates", "visitors", "visitors_7d", "visitors_to_date")


def mark_charged(batches: Iterator[pd.DataFrame], window_micros: int) -> Iterator[pd.DataFrame]:
    """Mark the moments at which a visitor's click on a job is charged; rows come by visitor, job and time.

    Only the last charged moment is remembered, also from one batch to the next.
    """
    timeline, charged_at = None, 0
    for rows in batches:
        charged = []
        for visitor, job, at in zip(rows["visitor_id"], rows["job_id"], rows["at"]):
            due = (visitor, job) != timeline or at - charged_at >= window_micros
            if due:
                timeline, charged_at = (visitor, job), at
            charged.append(due)
        yield rows[["job_id", "at", "clicks", "bid"]].assign(charged=charged)


def company_click_invoices(events: DataFrame, visitors: DataFrame, job: DataFrame, window_seconds: int = CHARGE_SECONDS) -> DataFrame:
    """Per company and month: clicks, free ones among them, and the sum of the charged clicks' bids.

    A visitor's click on a job is free if their last charged click on it is less
    than ``window_seconds`` older. Of clicks at one moment only the first by
    ``create_time`` can be charged, so each moment becomes one row before a
    visitor's clicks are put in order: a task reads as many rows of a visitor and
    job as there are moments, however often a machine clicked, and streams them.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    clicks = _clicks(events, visitors)
    month = lambda at: F.trunc(at, "month").alias("month")
    unknown = clicks.where("visitor_id IS NULL").select("job_id", month("event_time"), F.lit(1).alias("clicks"), F.lit(1).alias("charged"), "bid")
    moments = (
        clicks.where("visitor_id IS NOT NULL")
        .groupBy("visitor_id", "job_id", F.unix_micros("event_time").alias("at"))
        .agg(F.count("*").alias("clicks"), F.min(F.struct("create_time", "bid"))["bid"].alias("bid"))
    )
    in_order = moments.repartition("visitor_id", "job_id").sortWithinPartitions("visitor_id", "job_id", "at")
    marked = in_order.mapInPandas(
        lambda batches: mark_charged(batches, window_seconds * MICROS), "job_id long, at long, clicks long, bid int, charged boolean"
    )
    known = marked.select("job_id", month(F.timestamp_micros("at")), "clicks", F.col("charged").cast("int").alias("charged"), "bid")
    by_job = known.unionByName(unknown).groupBy("job_id", "month").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("charged").alias("charged"),
        F.coalesce(F.sum(F.when(F.col("charged") == 1, F.col("bid"))), F.lit(0)).alias("amount"),
    )
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    totals = join_lookup(by_job, companies, "job_id").groupBy("company_id", "month")
    return totals.agg(
        F.sum("clicks").alias("clicks"), (F.sum("clicks") - F.sum("charged")).alias("free_clicks"), F.sum("amount").alias("amount")
    )


def _first_by(rows: DataFrame, keys: list, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each key; Spark drops later ones before it shuffles."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= n)


def job_recommendation_pairs(events: DataFrame, visitors: DataFrame, k: int = 10, busy_jobs: int = BUSY_JOBS) -> DataFrame:
    """For each job the ``k`` jobs most alike: visitors who clicked both, divided by those who clicked either.

    Pairing all jobs of one visitor is cheap for people and ruinous for machines,
    which click a share of all jobs. So only visitors of at most ``busy_jobs`` jobs
    have theirs paired. Busy visitors are few, and jobs clicked by the same ones
    form a group. Jobs that share a given number of busy visitors with a group, and
    nobody else, rank by how few visitors they have: the first ``k`` + 1 of them hold
    every one that can be among a job's best. All figures are exact and count
    every visitor.
    """
    clicked = _clicks(events, visitors).where("visitor_id IS NOT NULL").select("visitor_id", "job_id").distinct()
    busy = clicked.groupBy("visitor_id").agg(F.count("*").alias("n")).where(F.col("n") > busy_jobs)
    clicked = join_lookup(clicked, busy.select("visitor_id", F.lit(True).alias("busy")), "visitor_id")
    jobs = clicked.groupBy("job_id").agg(
        F.count("*").alias("visitors"), F.sort_array(F.collect_set(F.when(F.col("busy"), F.col("visitor_id")))).alias("machines")
    )

    people = clicked.where("busy IS NULL")
    one, other = people.select("visitor_id", F.col("job_id").alias("a")), people.select("visitor_id", F.col("job_id").alias("b"))
    together = one.join(other, "visitor_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("people"))
    both_ways = F.array(*[F.struct(F.col(x).alias("job_id"), F.col(y).alias("similar_job_id"), "people") for x, y in ("ab", "ba")])
    by_people = together.select(F.inline(both_ways))

    fewest = [F.col("visitors"), F.col("similar_job_id")]
    groups = _first_by(jobs.where(F.size("machines") > 0).withColumnRenamed("job_id", "similar_job_id"), ["machines"], fewest, k + 1)
    members = groups.select("similar_job_id", "visitors", F.explode("machines").alias("machine"))
    sets = groups.select("machines").distinct().withColumn("machine", F.explode("machines"))
    near = sets.join(members, "machine").groupBy("machines", "similar_job_id", "visitors").agg(F.count("*").alias("common"))
    near = _first_by(near, ["machines", "common"], fewest, k + 1).select("machines", "similar_job_id")
    by_machines = jobs.join(near, "machines").where("job_id <> similar_job_id").select("job_id", "similar_job_id", F.lit(0).alias("people"))

    found = by_people.unionByName(by_machines).groupBy("job_id", "similar_job_id").agg(F.max("people").alias("people"))
    theirs = jobs.select(F.col("job_id").alias("similar_job_id"), F.col("visitors").alias("their_visitors"), F.col("machines").alias("their_machines"))
    shared = F.col("people") + F.size(F.array_intersect("machines", "their_machines"))
    scored = found.join(jobs, "job_id").join(theirs, "similar_job_id").withColumn("shared_visitors", shared)
    either = F.col("visitors") + F.col("their_visitors") - F.col("shared_visitors")
    scored = scored.select("job_id", "similar_job_id", "shared_visitors", (F.col("shared_visitors") / either).alias("similarity"))
    best = [F.desc("similarity"), F.desc("shared_visitors"), F.asc("similar_job_id")]
    return _first_by(scored, ["job_id"], best, k).select("job_id", "rank", "similar_job_id", "shared_visitors", "similarity")
