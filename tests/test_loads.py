"""Incremental loads, rebuilds, repairs and validation against their SQL statements and load properties."""

import datetime as dt
import tempfile

import pytest
from tables import data_dir, duck
from support import assert_same_rows, duck_rows, normalized

from hirefunnel.jobs import loads
from hirefunnel.plans import backfill_sql, incremental, incremental_sql

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (loads.incremental_delta, incremental_sql.INCREMENTAL_DELTA_SQL),
    (loads.incremental_refresh, incremental_sql.INCREMENTAL_REFRESH_SQL),
    (loads.etl_cycle, incremental_sql.ETL_CYCLE_SQL),
    (loads.rebuild_dates, incremental_sql.REBUILD_DATES_SQL),
    (loads.warehouse_history_repair, incremental_sql.WAREHOUSE_HISTORY_REPAIR_SQL),
    (loads.warehouse_without_bots, incremental_sql.WAREHOUSE_WITHOUT_BOTS_SQL),
    (loads.dashboard_data_mart, incremental_sql.DASHBOARD_DATA_MART_SQL),
    (loads.warehouse_partitioned_scan, incremental_sql.WAREHOUSE_PARTITIONED_SCAN_SQL),
    (loads.event_time_from_uuid, backfill_sql.EVENT_TIME_FROM_UUID_SQL),
    (loads.fill_missing_event_time, backfill_sql.FILL_MISSING_EVENT_TIME_SQL),
    (loads.log_backfill, backfill_sql.LOG_BACKFILL_SQL),
    (loads.tracking_ingest_validation, backfill_sql.TRACKING_INGEST_VALIDATION_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    result = job(spark, data_dir(folder))
    assert_same_rows(result, duck_rows(duck(data_dir(folder)), sql))


def test_refresh_is_idempotent(spark):
    from hirefunnel.sources.tables import read_fact_history, read_job, read_tracking
    from hirefunnel.sources.warehouse import read_table

    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="refresh-")
    incremental.seed_warehouse(spark, read_fact_history(spark, folder), "wh_idem", f"{run}/wh")
    tracking, job = read_tracking(spark, folder), read_job(spark, folder)
    mark = dt.datetime(2026, 5, 4, 6, 0, 0)
    incremental.incremental_refresh(spark, tracking, job, "wh_idem", run, mark)
    once = normalized(tuple(r) for r in read_table(spark, "wh_idem").collect())
    incremental.incremental_refresh(spark, tracking, job, "wh_idem", run, mark)
    incremental.incremental_refresh(spark, tracking, job, "wh_idem", run, mark + dt.timedelta(hours=3))
    again = normalized(tuple(r) for r in read_table(spark, "wh_idem").collect())
    assert once == again


def test_empty_log_reports_no_new_data(spark):
    from hirefunnel.schema import JOB_SCHEMA, TRACKING_SCHEMA
    from hirefunnel.sources.tables import read_fact_history
    from hirefunnel.sources.warehouse import read_table

    run = tempfile.mkdtemp(prefix="empty-")
    incremental.seed_warehouse(
        spark, read_fact_history(spark, data_dir("sf0.001")), "wh_empty", f"{run}/wh"
    )
    before = read_table(spark, "wh_empty").count()
    empty = spark.createDataFrame([], TRACKING_SCHEMA)
    job = spark.createDataFrame([], JOB_SCHEMA)
    marks = incremental.new_mark_table(spark, run)
    report = incremental.run_cycle(spark, empty, job, "wh_empty", marks, run)
    assert report["has_new_data"] is False and report["rows_written"] == 0
    assert incremental.incremental_refresh(spark, empty, job, "wh_empty", run) == 0
    assert read_table(spark, "wh_empty").count() == before


def test_sliced_scan_covers_every_row_once(spark):
    from hirefunnel.sources.scans import sliced_scan

    rows = [(i,) for i in range(-5, 30)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "v bigint")
    for lower, upper, n in [(0, 20, 4), (10, 12, 8), (-100, 100, 3), (0, 1, 1)]:
        assert sorted(sliced_scan(df, "v", lower, upper, n).collect(), key=str) == sorted(
            df.collect(), key=str
        )


def test_slices_are_even_and_need_no_shuffle(spark):
    from hirefunnel.sources.scans import slice_conditions, sliced_scan, split_points
    from hirefunnel.sources.tables import read_fact_history

    fact = read_fact_history(spark, data_dir("sf0.01"))
    parts = slice_conditions("job_id", split_points(fact, "job_id", None, None, 8))
    sizes = [fact.where(part).count() for part in parts]
    assert sum(sizes) == fact.count() and max(sizes) <= 2 * sum(sizes) / 8
    assert "Exchange" not in sliced_scan(fact, "job_id")._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        sliced_scan(fact, "job_id", slices=0)


def test_uuid_vectors(spark):
    from pyspark.sql import functions as F

    from hirefunnel.functions import uuid_v1_text, uuid_v1_time

    vectors = [
        ("c232ab00-9414-11ec-b3c8-9f6bdeced846", "2022-02-22 19:22:22"),
        ("C232AB00-9414-11EC-B3C8-9F6BDECED846", "2022-02-22 19:22:22"),
        ("13814000-1dd2-11b2-8000-000000000000", "1970-01-01 00:00:00"),
        ("1419d676-1dd2-11b2-8000-000000000000", "1970-01-01 00:00:00"),
        ("919108f7-52d1-4320-9bac-f847db4148a8", None),
        ("{c232ab00-9414-11ec-b3c8-9f6bdeced846}", None),
        ("not-a-uuid", None),
        (None, None),
    ]
    df = spark.createDataFrame(vectors, "create_time string, want string")
    got = df.select("want", uuid_v1_text("create_time").alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got)
    frac = df.limit(4).select(uuid_v1_time("create_time").alias("t")).collect()
    assert frac[3]["t"] == dt.datetime(1970, 1, 1, 0, 0, 0, 999999)


def test_uuid_round_trip(spark):
    import uuid

    from pyspark.sql import functions as F

    from hirefunnel.functions import uuid_v1_micros, v1_uuid_from_micros

    df = spark.range(2000).select(
        (F.lit(1_700_000_000_000_000) + F.col("id") * 7_777_777_777).alias("m"), F.col("id")
    )
    out = df.select("m", v1_uuid_from_micros("m", F.lit(5), "id").alias("u")).select(
        "m", "u", uuid_v1_micros("u").alias("back")
    ).collect()
    for r in out:
        assert r["back"] == r["m"]
        parsed = uuid.UUID(r["u"])
        assert parsed.version == 1
        assert (parsed.time - 0x01B21DD213814000) // 10 == r["m"]


def test_cycles_rebuild_only_changed_dates(spark):
    from hirefunnel.operators.prepare import counted_events
    from hirefunnel.operators.warehouse import hourly_fact
    from hirefunnel.schema import FACT_SCHEMA, JOB_SCHEMA, TRACKING_SCHEMA
    from hirefunnel.sources.warehouse import read_table

    # Made-up log rows.
    def ev(n, ts, job, track="click"):
        return (f"ev-{n}", 1, 7, track, 3, job, 5, ts)

    first = [ev(1, "2026-05-01 10:00:00", 1), ev(2, "2026-05-02 11:00:00", 1), ev(3, "2026-05-03 12:00:00", 2)]
    late = [ev(4, "2026-05-02 11:30:00", 2, "unqualified")]
    job = spark.createDataFrame([(1, 100, None, None, "a", None), (2, 200, None, None, "b", None)], JOB_SCHEMA)
    run = tempfile.mkdtemp(prefix="cycles-")
    empty = spark.createDataFrame([], FACT_SCHEMA)
    incremental.seed_warehouse(spark, empty, "wh_cycles", f"{run}/wh")
    marks = incremental.new_mark_table(spark, run)
    log1 = spark.createDataFrame(first, TRACKING_SCHEMA)
    assert incremental.run_cycle(spark, log1, job, "wh_cycles", marks, run)["has_new_data"]
    assert not incremental.run_cycle(spark, log1, job, "wh_cycles", marks, run)["has_new_data"]
    log2 = spark.createDataFrame(first + late, TRACKING_SCHEMA)
    plan = incremental.plan_cycle(spark, log2, "wh_cycles", marks)
    assert plan.has_new_data and plan.dirty == [dt.date(2026, 5, 2)]
    report = incremental.run_cycle(spark, log2, job, "wh_cycles", marks, run)
    assert report["rows_written"] == 2
    expected = hourly_fact(counted_events(log2), job, "bucket")
    assert normalized(tuple(r) for r in read_table(spark, "wh_cycles").collect()) == normalized(
        tuple(r) for r in expected.collect()
    )


def test_cycle_scenarios_late_click_and_one_event_per_cycle(spark):
    from hirefunnel.schema import FACT_SCHEMA, JOB_SCHEMA, TRACKING_SCHEMA
    from hirefunnel.sources.warehouse import read_table

    job = spark.createDataFrame([(1, 500, 999, 99, "a", None)], JOB_SCHEMA)

    # Made-up log rows.
    def ev(n, ts, track="click", bid=1):
        return (f"id-{n}", bid, 10, track, 100, 1, 7, ts)

    def fresh(name):
        run = tempfile.mkdtemp(prefix=name)
        incremental.seed_warehouse(spark, spark.createDataFrame([], FACT_SCHEMA), name, f"{run}/wh")
        return run, incremental.new_mark_table(spark, run)

    # A click arriving after a full load, inside an hour already loaded, is counted.
    run, marks = fresh("wh_late")
    log = [ev(1, "2024-01-01 10:00:00"), ev(2, "2024-01-01 10:10:00", bid=None), ev(5, "2024-01-01 11:00:00", "unqualified")]
    incremental.run_cycle(spark, spark.createDataFrame(log, TRACKING_SCHEMA), job, "wh_late", marks, run)
    log.append(ev(13, "2024-01-01 10:30:00"))
    incremental.run_cycle(spark, spark.createDataFrame(log, TRACKING_SCHEMA), job, "wh_late", marks, run)
    hour10 = read_table(spark, "wh_late").where("hours = 10").collect()
    assert len(hour10) == 1 and hour10[0]["clicks"] == 3 and hour10[0]["spend_hour"] == 2

    # Three unqualified events of one entity, one per cycle, give one row counting three.
    run, marks = fresh("wh_split")
    log = []
    for n, ts in enumerate(["2024-01-01 11:00:00", "2024-01-01 11:20:00", "2024-01-01 11:40:00"]):
        log.append(ev(20 + n, ts, "unqualified"))
        incremental.run_cycle(spark, spark.createDataFrame(log, TRACKING_SCHEMA), job, "wh_split", marks, run)
    rows = read_table(spark, "wh_split").collect()
    assert len(rows) == 1 and rows[0]["disqualified_application"] == 3
