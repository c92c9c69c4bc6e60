"""Load, repair and scan jobs that write: each works in a fresh folder and returns what it wrote."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import parse_event_time
from hirefunnel.operators.mart import MART_COLUMNS
from hirefunnel.operators.prepare import default_bid
from hirefunnel.operators.validation import classify_rows
from hirefunnel.plans import backfill, incremental, upkeep
from hirefunnel.schema import DEFAULTED_IDS, FACT_COLUMNS, TRACKING_COLUMNS
from hirefunnel.sources import log_store, scans
from hirefunnel.sources.session import given_utc, new_run_dir, new_table_name, use_utc
from hirefunnel.sources.tables import read_fact_history, read_job, read_tracking, read_visitors
from hirefunnel.sources.warehouse import read_table, stored_mark

CYCLE_SCHEMA = "source_mark timestamp, target_mark timestamp, has_new_data boolean, rows_written bigint"


def _warehouse_from_history(spark: SparkSession, data_dir: str, name: str):
    """A fresh warehouse table seeded with the earlier loader's rows, and its run folder."""
    run_dir = new_run_dir(spark, name)
    table = new_table_name(name)
    incremental.seed_warehouse(spark, read_fact_history(spark, data_dir), table, f"{run_dir}/{table}")
    return table, run_dir


def incremental_delta(
    spark: SparkSession, data_dir: str, mark: str = "2026-05-04 06:00:00"
) -> DataFrame:
    """The hourly fact over the events at or after ``mark`` only."""
    use_utc(spark)
    tracking, job = read_tracking(spark, data_dir), read_job(spark, data_dir)
    return incremental.delta_fact(tracking, job, mark)


def incremental_refresh(
    spark: SparkSession, data_dir: str, mark: str | None = None, lookback_days: float = 1.0
) -> DataFrame:
    """Refresh a copy of the warehouse from the log: whole dates from ``mark - lookback`` on."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    marks = incremental.new_mark_table(spark, run_dir)
    incremental.incremental_refresh(
        spark,
        read_tracking(spark, data_dir),
        read_job(spark, data_dir),
        table,
        run_dir,
        given_utc(mark) if mark else None,
        dt.timedelta(days=lookback_days),
        marks,
    )
    return read_table(spark, table)


def etl_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load cycle against a copy of the warehouse with no stored mark yet; its report as a row."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    marks = incremental.new_mark_table(spark, run_dir)
    report = incremental.run_cycle(
        spark, read_tracking(spark, data_dir), read_job(spark, data_dir), table, marks, run_dir
    )
    return spark.createDataFrame([report], CYCLE_SCHEMA)


def warehouse_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the warehouse after repeated slices were dropped and split hours merged."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    upkeep.repair_warehouse(spark, table, run_dir)
    return read_table(spark, table)


def warehouse_without_bots(spark: SparkSession, data_dir: str, bot_visitors: tuple = (1, 2, 3)) -> DataFrame:
    """A refreshed copy of the warehouse, restated without the events of the visitors ``bot_visitors``."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    marks = incremental.new_mark_table(spark, run_dir)
    tracking, job = read_tracking(spark, data_dir), read_job(spark, data_dir)
    incremental.incremental_refresh(spark, tracking, job, table, run_dir, mark_table=marks)
    loaded = stored_mark(spark, marks, incremental.LOAD_NAME)
    if loaded is not None:
        visitors = read_visitors(spark, data_dir)
        upkeep.restate_without_visitors(spark, table, tracking, job, visitors, bot_visitors, loaded["owned_from"], run_dir)
    return read_table(spark, table)


def dashboard_data_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's daily figures and running totals, from a refreshed and repaired copy of the warehouse."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    job, mart = read_job(spark, data_dir), new_table_name("dashboard_mart")
    incremental.incremental_refresh(spark, read_tracking(spark, data_dir), job, table, run_dir)
    upkeep.repair_warehouse(spark, table, run_dir)
    upkeep.refresh_mart(spark, table, job, mart, run_dir)
    return read_table(spark, mart, MART_COLUMNS)


def rebuild_dates(
    spark: SparkSession, data_dir: str, from_date: str = "2026-05-04", to_date: str = "2026-05-10"
) -> DataFrame:
    """Rebuild a copy of the warehouse for ``[from_date, to_date]`` from the log."""
    use_utc(spark)
    table, run_dir = _warehouse_from_history(spark, data_dir, "warehouse")
    incremental.rebuild_dates(
        spark,
        read_tracking(spark, data_dir),
        read_job(spark, data_dir),
        table,
        run_dir,
        dt.date.fromisoformat(from_date),
        dt.date.fromisoformat(to_date),
    )
    return read_table(spark, table)


def warehouse_partitioned_scan(
    spark: SparkSession,
    data_dir: str,
    column: str = "job_id",
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 8,
) -> DataFrame:
    """The warehouse table read in ``slices`` parallel slices of ``column``.

    Slices hold about equally many of the rows within the bounds, or of all rows without them.
    """
    use_utc(spark)
    fact = read_fact_history(spark, data_dir)
    return scans.sliced_scan(fact, column, lower, upper, slices).select(*FACT_COLUMNS)


def event_time_from_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row\'s create_time with the time its version-1 UUID carries."""
    use_utc(spark)
    return backfill.event_time_from_uuid(read_tracking(spark, data_dir))


def fill_missing_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with only missing or unreadable event times repaired from the UUID."""
    use_utc(spark)
    return backfill.fill_missing_event_time(read_tracking(spark, data_dir))


def log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the log with event times from its UUIDs, through checked staging."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "log_backfill")
    table = new_table_name("tracking_log")
    read_tracking(spark, data_dir).write.parquet(f"{run_dir}/{table}")
    log_store.create_log_table(spark, table, f"{run_dir}/{table}")
    rewritten = backfill.backfill_event_time(spark.table(table))
    log_store.replace_log(spark, table, rewritten, f"{run_dir}/{table}_rewritten")
    return spark.table(table).select(*TRACKING_COLUMNS)


def tracking_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort every log row into a clean event table or a quarantine; return each row's verdict.

    One pass writes both, as two partitions of one table: accepted rows as
    counted events, rejected rows as stored, with their reason.
    """
    use_utc(spark)
    out = f"{new_run_dir(spark, 'ingest')}/events"
    accepted = F.col("reason").isNull()
    cleaned = {c: F.when(accepted, F.coalesce(c, F.lit(0).cast("bigint"))).otherwise(F.col(c)) for c in DEFAULTED_IDS}
    cleaned["bid"] = F.when(accepted, default_bid(F.col("custom_track"), F.col("bid"))).otherwise(F.col("bid"))
    judged = classify_rows(read_tracking(spark, data_dir)).withColumns(
        cleaned | {"event_time": parse_event_time("ts"), "accepted": accepted}
    )
    judged.write.partitionBy("accepted").parquet(out)
    return spark.read.parquet(out).select("create_time", "reason", "uuid_ok")
