"""Keeping the warehouse and what is built on it in order: repairs of old loads, restatements without bots, and the dashboard's mart."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import event_date, event_hour, parse_event_time
from hirefunnel.operators.joins import join_lookup
from hirefunnel.operators.mart import MART_COLUMNS, MART_SCHEMA, mart_rows
from hirefunnel.operators.prepare import counted_events, with_buckets
from hirefunnel.operators.repair import dates_to_repair, repair_buckets
from hirefunnel.plans import incremental
from hirefunnel.plans.incremental import owned_rows, refresh_rows
from hirefunnel.schema import BUCKET_KEY, DEFAULTED_IDS
from hirefunnel.sources.session import new_table_name, shared_root
from hirefunnel.sources.warehouse import create_partitioned_table, publish_partitions, read_table, replace_dates, stage_rows


def repair_warehouse(spark: SparkSession, table: str, run_dir: str) -> list:
    """Merge split and repeated buckets in the warehouse table; return the dates that had any.

    Only those dates are written, to a place of their own, and then take the old
    ones' place. If the write fails, the table stays as it was; a second run finds
    nothing to do.
    """
    dates = dates_to_repair(read_table(spark, table))
    if dates:
        staging = new_table_name("repair")
        stage_rows(spark, repair_buckets(read_table(spark, table).where(F.col("dates").isin(dates))), staging, f"{run_dir}/{staging}")
        publish_partitions(spark, table, staging, f"{run_dir}/{staging}", dates)
    return dates


def restate_without_visitors(
    spark: SparkSession, table: str, log: DataFrame, job: DataFrame, visitors: DataFrame, unwanted, first: dt.date, run_dir: str
) -> list:
    """Rebuild the warehouse's dates from ``first`` on as if the visitors ``unwanted`` had never come; return the dates rebuilt.

    Only hours and ads with such events are worked out again; the other rows of their dates
    are taken over as loaded. Dates are published like any load:
    if the write fails, the table stays as it was. The log is only read.
    """
    theirs = visitors.where(F.col("visitor_id").isin(list(unwanted))).select("create_time")
    their_events = counted_events(join_lookup(owned_rows(log, first), theirs, "create_time", "left_semi"), from_date=first)
    shared_root(spark)
    buckets = with_buckets(their_events).select(*BUCKET_KEY).distinct().checkpoint()
    dates = sorted(r[0] for r in buckets.select("dates").distinct().collect())
    if dates:
        others = join_lookup(rows_in_buckets(log, buckets), theirs, "create_time", "left_anti")
        untouched = join_lookup(read_table(spark, table).where(F.col("dates").isin(dates)), buckets, BUCKET_KEY, "left_anti")
        restated = refresh_rows(others, job, dates[0], dates[-1], dates)
        staging = new_table_name("restated")
        incremental.stage_rows(spark, untouched.unionByName(restated), staging, f"{run_dir}/{staging}")
        publish_partitions(spark, table, staging, f"{run_dir}/{staging}", dates)
    return dates


def rows_in_buckets(log: DataFrame, buckets: DataFrame) -> DataFrame:
    """The log rows, replays included, whose events fall into one of the hourly ``buckets``."""
    at, zero = parse_event_time("ts"), F.lit(0).cast("bigint")
    parts = {"job_id": F.col("job_id"), "dates": event_date(at), "hours": event_hour(at)} | {c: F.coalesce(c, zero) for c in DEFAULTED_IDS}
    named = log.withColumns({f"_{c}": parts[c] for c in BUCKET_KEY})
    keys = [f"_{c}" for c in BUCKET_KEY]
    return join_lookup(named, buckets.select(*BUCKET_KEY).toDF(*keys), keys, "left_semi").select(*log.columns)


def refresh_mart(spark: SparkSession, warehouse: str, job: DataFrame, mart: str, run_dir: str, first: dt.date | None = None) -> None:
    """Rebuild the mart's dates from ``first`` on (all without it), carrying on the totals of the dates before.

    The mart is a table of its own and is created if need be. Dates are replaced,
    never added to, so a rerun gives the same rows.
    """
    create_partitioned_table(spark, mart, f"{run_dir}/{mart}", MART_SCHEMA)
    fact, earlier = read_table(spark, warehouse), None
    if first is not None:
        fact = fact.where(F.col("dates") >= F.lit(first))
        earlier = read_table(spark, mart, MART_COLUMNS).where(F.col("dates") < F.lit(first))
    staging = new_table_name("mart")
    stage_rows(spark, mart_rows(fact, job, earlier), staging, f"{run_dir}/{staging}", MART_SCHEMA)
    replace_dates(spark, mart, staging, f"{run_dir}/{staging}", first or dt.date.min)
