"""Incremental loads of the hourly fact: decide, stage, publish, then commit the mark.

A load owns every date from ``D = date(mark - lookback)`` on. It recomputes
those dates in full from the log, so late events are counted whenever they
arrive and a rerun replaces instead of adding. Rows use the per-bucket
freshness, which depends only on a bucket's own events, so recomputing a
date never disturbs another.

The steps are separate so that a stop between any two leaves a consistent
warehouse: staging is durable, publishing replaces whole dates, and the mark
is stored only after publishing. A restarted cycle resumes from the stored
mark and simply replaces the same dates again. Publishing points the
warehouse's date partitions at the staged files, so no row is copied twice.
"""

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import parse_event_time
from hirefunnel.operators.marks import target_mark
from hirefunnel.operators.prepare import counted_events
from hirefunnel.operators.warehouse import hourly_fact
from hirefunnel.schema import FACT_COLUMNS, TRACKING_COLUMNS
from hirefunnel.sources.event_log import EVENT_DATE, on_dates
from hirefunnel.sources.session import collected_utc, given_utc, new_table_name
from hirefunnel.sources.warehouse import (
    create_mark_table,
    create_partitioned_table,
    in_date_range,
    overwrite_table,
    publish_partitions,
    read_table,
    replace_dates,
    stage_rows,
    store_mark,
    stored_fingerprints,
    stored_mark,
)

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK = dt.timedelta(days=1)
LOAD_NAME = "hourly_fact"


def seed_warehouse(spark: SparkSession, fact: DataFrame, table: str, location: str) -> DataFrame:
    """Create the warehouse table at ``location`` holding ``fact``'s rows as they are."""
    create_partitioned_table(spark, table, location)
    overwrite_table(fact.select(*FACT_COLUMNS), table)
    return read_table(spark, table)


def delta_fact(tracking: DataFrame, job: DataFrame, mark) -> DataFrame:
    """The hourly fact over the events at or after ``mark`` only, entity freshness within that slice."""
    return hourly_fact(counted_events(tracking, since=mark), job, "entity")


def refresh_rows(
    tracking: DataFrame,
    job: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    only: list | None = None,
    date_rows: dict | None = None,
):
    """Bucket-freshness fact rows dated in ``[first, last]`` (or just the dates ``only``).

    Rows are computed from all events of those dates, whenever they arrived.
    With ``date_rows``, the log rows of each date, the log is shuffled once, and
    the rows of a date come out in few tasks, ready to be written.
    """
    rows = on_dates(tracking, first, last, only)
    day = F.substring("ts", 1, 10)
    if only is not None:
        rows = rows.where(day.isin([d.isoformat() for d in only]))
    return hourly_fact(counted_events(rows, from_date=first, to_date=last, date_rows=date_rows), job, "bucket")


def log_fingerprint(tracking: DataFrame) -> DataFrame:
    """One row per event date (NULL for unparsable times): latest time, rows and a content digest.

    The digest combines a 64-bit hash of every whole row bit by bit, which can't
    overflow; with the row count, any added, removed or rewritten row of a date
    changes the date's fingerprint. It is one
    narrow aggregate with map-side combining; its output has one row per
    date in the log's span.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in TRACKING_COLUMNS])
    # Selected first, so that each time is parsed once.
    time = parse_event_time("ts")
    day = F.col(EVENT_DATE) if EVENT_DATE in tracking.columns else F.to_date(time)
    timed = tracking.select(time.alias("time"), day.alias("dates"), row_hash.alias("row_hash"))
    return timed.groupBy("dates").agg(
        F.max("time").alias("latest"),
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor("row_hash").alias("digest"),
    )


def owned_rows(tracking: DataFrame, first: dt.date) -> DataFrame:
    """Log rows that may be dated ``first`` or later: their stored text sorts at or after that date's."""
    return on_dates(tracking, first).where(F.col("ts") >= F.lit(first.isoformat()))


def warehouse_mark(spark: SparkSession, table: str) -> dt.datetime:
    """The warehouse's latest ``updated_at``, or the early default."""
    return collected_utc(target_mark(spark.table(table)).first()[0])


def first_owned_date(mark: dt.datetime, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> dt.date:
    """The UTC date from which a load with this mark owns the warehouse."""
    return (given_utc(mark) - lookback).date()


def stage_dates(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    run_dir: str,
    first: dt.date,
    last: dt.date | None = None,
    only: list | None = None,
    date_rows: dict | None = None,
) -> tuple[str, str, int]:
    """Write the recomputed rows of ``[first, last]`` (or of the dates ``only``) to a fresh staging table.

    ``date_rows`` gives the log rows of each date and is counted if absent.
    Returns the staging table, its location and its row count.
    """
    if date_rows is None:
        counted = in_date_range(log_fingerprint(owned_rows(tracking, first)).select("dates", "rows"), first, last)
        date_rows = {r["dates"]: r["rows"] for r in counted.collect()}
    staging = new_table_name("staging")
    location = f"{run_dir}/{staging}"
    stage_rows(spark, refresh_rows(tracking, job, first, last, only, date_rows), staging, location, dealt=True)
    return staging, location, spark.table(staging).count()


def rebuild_dates(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    table: str,
    run_dir: str,
    first: dt.date,
    last: dt.date,
) -> int:
    """Replace the warehouse's dates in ``[first, last]`` with rows recomputed from the log.

    Dates outside the range are untouched; dates inside it with no events
    lose their old rows. A failed staging write leaves the warehouse as it was.
    """
    staging, location, rows = stage_dates(spark, tracking, job, run_dir, first, last)
    replace_dates(spark, table, staging, location, first, last)
    return rows


def incremental_refresh(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    table: str,
    run_dir: str,
    mark: dt.datetime | None = None,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    mark_table: str | None = None,
) -> int:
    """Recompute whole dates from ``date(mark - lookback)`` on and replace them in the warehouse.

    ``mark`` defaults to the warehouse's latest ``updated_at``. An empty log
    (no parsable event time) is reported as no new data and writes nothing.
    Returns the number of rows written. With ``mark_table``, the log's
    source mark is stored there after the write succeeds.
    """
    if mark is None:
        mark = warehouse_mark(spark, table)
    first = first_owned_date(mark, lookback)
    by_date = log_fingerprint(owned_rows(tracking, first)).select("dates", "latest", "rows").collect()
    source_mark = max((collected_utc(r["latest"]) for r in by_date if r["latest"] is not None), default=None)
    rows_read = sum(r["rows"] for r in by_date)
    if source_mark is None:
        # Nothing on the owned dates; an older event still tells a quiet log from an empty one.
        source_mark, rows_read = collected_utc(tracking.agg(F.max(parse_event_time("ts"))).first()[0]), 0
    if source_mark is None:
        log.info("no new data: the log holds no parsable event time")
        return 0
    date_rows = {r["dates"]: r["rows"] for r in by_date if r["dates"] is not None}
    staging, location, rows = stage_dates(spark, tracking, job, run_dir, first, date_rows=date_rows)
    replace_dates(spark, table, staging, location, first)
    if mark_table is not None:
        store_mark(spark, mark_table, LOAD_NAME, source_mark, first, rows_read)
    return rows


@dataclass
class CyclePlan:
    """What one load cycle found: both marks, the decision, the dates it owns and must rebuild.

    ``dirty`` is None when every owned date is rebuilt (the first cycle), else
    the owned dates whose log rows changed since the last committed cycle.
    """

    source_mark: dt.datetime | None
    target_mark: dt.datetime
    has_new_data: bool
    owned_from: dt.date
    log_rows: int  # rows on or after the first owned date
    fingerprints: list
    dirty: list | None


def plan_cycle(
    spark: SparkSession,
    tracking: DataFrame,
    table: str,
    mark_table: str,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    name: str = LOAD_NAME,
    newer_only: bool = True,
) -> CyclePlan:
    """Compare the log with the last committed cycle (or the warehouse when there is none).

    One aggregate over the log rows on or after the first owned date gives
    their per-date fingerprints, hence the latest event time. The first
    cycle takes the warehouse's latest ``updated_at`` as its mark and owns
    dates from ``date(mark - lookback)`` on. Later cycles keep that date, so an event
    arriving days late still lands in an owned date, and rebuild only the
    owned dates whose fingerprint changed. A cycle has new data when the
    log's latest event time passed the stored mark or an owned date changed
    (its events may all be older, or a skewed future time may hold the mark).
    A NULL source mark with no changed date is never new data. Without
    ``newer_only``, any event on an owned date is new data to the first cycle,
    even one older than the warehouse's mark.
    """
    state = stored_mark(spark, mark_table, name)
    if state is None:
        target = warehouse_mark(spark, table)
        owned_from = first_owned_date(target, lookback)
    else:
        target, owned_from = collected_utc(state["mark"]), state["owned_from"]
    by_date = log_fingerprint(owned_rows(tracking, owned_from)).collect()
    times = [collected_utc(r["latest"]) for r in by_date if r["latest"] is not None]
    if times:
        src = max(times)
    else:
        src = collected_utc(tracking.agg(F.max(parse_event_time("ts"))).first()[0])
    rows = sum(r["rows"] for r in by_date)
    if state is None:
        dirty = None
    else:
        before = stored_fingerprints(spark, mark_table, name, state["cycle"])
        now = {
            r["dates"]: (r["rows"], r["digest"])
            for r in by_date
            if r["dates"] is not None and r["dates"] >= owned_from
        }
        dirty = sorted(d for d in set(before) | set(now) if before.get(d) != now.get(d))
    fingerprints = [
        (r["dates"], r["rows"], r["digest"])
        for r in by_date
        if r["dates"] is not None and r["dates"] >= owned_from
    ]
    if newer_only or state is not None:
        has_new = bool(dirty) or (newer_only and src is not None and src > target)
    else:
        has_new = bool(fingerprints)
    return CyclePlan(src, target, has_new, owned_from, rows, fingerprints, dirty)


def commit_cycle(spark: SparkSession, mark_table: str, plan: CyclePlan, name: str = LOAD_NAME) -> None:
    """Store the cycle's mark and fingerprints; only after its rows were published."""
    mark = plan.target_mark if plan.source_mark is None else max(plan.source_mark, plan.target_mark)
    store_mark(
        spark, mark_table, name, mark, plan.owned_from, plan.log_rows, plan.fingerprints
    )


def publish_cycle(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    table: str,
    run_dir: str,
    plan: CyclePlan,
) -> int:
    """Stage and publish the dates the plan must rebuild; return the rows written."""
    date_rows = {d: n for d, n, _ in plan.fingerprints}
    if plan.dirty is None:
        staging, location, rows = stage_dates(spark, tracking, job, run_dir, plan.owned_from, date_rows=date_rows)
        replace_dates(spark, table, staging, location, plan.owned_from)
        return rows
    if not plan.dirty:
        return 0
    staging, location, rows = stage_dates(
        spark, tracking, job, run_dir, min(plan.dirty), max(plan.dirty), plan.dirty, date_rows
    )
    publish_partitions(spark, table, staging, location, plan.dirty)
    return rows


def run_cycle(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    table: str,
    mark_table: str,
    run_dir: str,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    name: str = LOAD_NAME,
    newer_only: bool = True,
) -> dict:
    """One load cycle: decide, and when the log is newer stage, publish and commit.

    Prints the cycle's duration, as an operator watching the loop expects.
    """
    started = time.perf_counter()
    plan = plan_cycle(spark, tracking, table, mark_table, lookback, name, newer_only)
    rows = 0
    if plan.has_new_data:
        rows = publish_cycle(spark, tracking, job, table, run_dir, plan)
        commit_cycle(spark, mark_table, plan, name)
    else:
        log.info("no new data found")
    elapsed = time.perf_counter() - started
    print(f"load cycle took {elapsed:.3f} seconds")
    return {
        "source_mark": plan.source_mark,
        "target_mark": plan.target_mark,
        "has_new_data": plan.has_new_data,
        "rows_written": rows,
    }


def poll(
    spark: SparkSession,
    read_log,
    job: DataFrame,
    table: str,
    mark_table: str,
    run_dir: str,
    interval_seconds: float = 10.0,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    max_cycles: int | None = None,
) -> list[dict]:
    """Run cycles, waiting ``interval_seconds`` between them, until one finds no new data.

    ``read_log`` returns the log as it is now, so each cycle sees what has
    arrived since the last one. New data are events that no earlier cycle has
    loaded, whatever their time. A quiet cycle ends this call, not the watch: call
    again when more may have arrived.
    """
    reports = []
    while max_cycles is None or len(reports) < max_cycles:
        report = run_cycle(spark, read_log(), job, table, mark_table, run_dir, lookback, newer_only=False)
        reports.append(report)
        if not report["has_new_data"]:
            break
        time.sleep(interval_seconds)
    return reports


def new_mark_table(spark: SparkSession, run_dir: str) -> str:
    name = new_table_name("load_marks")
    create_mark_table(spark, name, f"{run_dir}/{name}")
    return name
