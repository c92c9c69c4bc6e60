"""The dated log, the lasting warehouse table, repairs and the mart: over separate runs, stops and late events."""

import datetime as dt
import tempfile

import pytest
from support import normalized

from hirefunnel.operators.mart import MART_COLUMNS
from hirefunnel.operators.prepare import counted_events
from hirefunnel.operators.warehouse import hourly_fact
from hirefunnel.plans import incremental, load_job, upkeep
from hirefunnel.schema import FACT_SCHEMA, JOB_SCHEMA, TRACKING_SCHEMA
from hirefunnel.sources import event_log
from hirefunnel.sources.warehouse import read_table

# Made-up log rows: late, a year ahead, without a readable time, and a replay.
OLD = [(f"a{n}", 1, 7, "click", 3, 1 + n % 2, 5, f"2026-05-0{1 + n % 3} 10:00:00") for n in range(9)]
NEW = [("b1", 2, 7, "click", 3, 1, 5, "2026-05-02 10:30:00"), ("b2", None, None, "qualified", 3, 2, None, "2027-05-02T10:30:00"), ("b3", 2, 7, "click", 3, 1, 5, "soon"), OLD[0]]


@pytest.fixture
def job(spark):
    return spark.createDataFrame([(1, 100, None, None, "a", None), (2, None, None, None, None, None)], JOB_SCHEMA)


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def new_log(spark, name):
    event_log.create_event_log(spark, name, f"{tempfile.mkdtemp(prefix='log-')}/{name}")
    return lambda rows, delivery: event_log.add_delivery(spark, name, spark.createDataFrame(rows, TRACKING_SCHEMA), delivery)


def test_deliveries_count_once(spark):
    add = new_log(spark, "log_twice")
    assert add(OLD, "old") and add(NEW, "new") and not add(NEW, "new")
    log = event_log.read_event_log(spark, "log_twice")
    assert rows_of(log.drop("event_date")) == normalized(OLD + NEW)
    assert {r.create_time: r.event_date for r in log.collect()}["b2"] == dt.date(2027, 5, 2) and log.where("event_date IS NULL").count() == 1


def test_stopped_delivery_is_hidden_until_repeated(spark, monkeypatch):
    add = new_log(spark, "log_stopped")
    add(OLD, "old")
    with monkeypatch.context() as stopped:
        stopped.setattr(event_log, "deliveries_table", lambda table: table + "_missing" if stopped_after(table) else table + "_deliveries")
        calls = []

        def stopped_after(table):
            calls.append(table)
            return len(calls) > 1  # the rows are written by then

        with pytest.raises(Exception):
            add(NEW, "new")
    assert event_log.read_event_log(spark, "log_stopped").count() == len(OLD)
    add(NEW, "new")
    assert rows_of(event_log.read_event_log(spark, "log_stopped").drop("event_date")) == normalized(OLD + NEW)


def test_loads_read_only_their_dates(spark, job, capsys):
    new_log(spark, "log_pruned")(OLD + NEW, "all")
    log = event_log.read_event_log(spark, "log_pruned")
    incremental.refresh_rows(log, job, dt.date(2026, 5, 2)).explain("formatted")
    filters = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PartitionFilters")]
    assert filters and all("event_date" in x and "2026-05-02" in x for x in filters)


def forget(spark, table):
    """What a new session without a lasting catalog knows of the table: nothing. No file goes."""
    spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE {table}_by_date")


@pytest.mark.parametrize("parts", [(OLD, NEW), (NEW, OLD)], ids=["older first", "newer first"])
def test_named_table_outlasts_its_runs(spark, job, parts):
    table, place = f"lasting_{parts[0] is OLD}".lower(), tempfile.mkdtemp(prefix="lasting-")
    run = lambda rows: load_job.load_table(spark, spark.createDataFrame(rows, TRACKING_SCHEMA), job, table, place)
    everything = spark.createDataFrame(OLD + NEW, TRACKING_SCHEMA)
    assert run(parts[0]) > 0
    forget(spark, table)
    assert run(parts[0] + parts[1]) > 0
    forget(spark, table)
    assert run(parts[0] + parts[1]) == 0
    assert spark.table(table).columns == FACT_SCHEMA.names
    assert rows_of(spark.table(table)) == rows_of(hourly_fact(counted_events(everything), job, "bucket"))


def test_stopped_run_leaves_the_named_table(spark, job, monkeypatch):
    place = tempfile.mkdtemp(prefix="lasting-")
    load_job.load_table(spark, spark.createDataFrame(OLD, TRACKING_SCHEMA), job, "lasting_stop", place)
    before = rows_of(spark.table("lasting_stop"))
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        log = spark.sql("SELECT 'z' create_time, 1 bid, 7L campaign_id, 'click' custom_track, 3L group_id, 1L job_id, 5L publisher_id, '2026-05-01 11:00:00' ts")
        with pytest.raises(RuntimeError):
            load_job.load_table(spark, log, job, "lasting_stop", place)
    forget(spark, "lasting_stop")
    assert load_job.load_table(spark, spark.createDataFrame(OLD, TRACKING_SCHEMA), job, "lasting_stop", place) == 0
    assert rows_of(spark.table("lasting_stop")) == before


def fact_row(day, hour=1, clicks=2, spend=3, bid=1.5, company=None):
    return (1, day, hour, 5, company, 7, 3, None, None, 1, clicks, bid, spend, None, "Cassandra")


def test_repair_merges_and_then_rests(spark):
    day, other, run = dt.date(2026, 4, 20), dt.date(2026, 4, 21), tempfile.mkdtemp(prefix="repair-")
    rows = [fact_row(day), fact_row(day), fact_row(day, clicks=4, spend=9, bid=2.25, company=8), fact_row(other), *[fact_row(None)] * 2, *[fact_row(day, None)] * 2]
    incremental.seed_warehouse(spark, spark.createDataFrame(rows, FACT_SCHEMA), "wh_repair", f"{run}/wh")
    merged = (1, day, 1, 5, 8, 7, 3, None, None, 2, 6, 2.0, 12, None, "Cassandra")
    assert upkeep.repair_warehouse(spark, "wh_repair", run) == [day]
    assert rows_of(read_table(spark, "wh_repair")) == normalized([merged, *rows[3:]])
    assert upkeep.repair_warehouse(spark, "wh_repair", run) == []


def test_failed_repair_leaves_the_warehouse(spark, monkeypatch):
    day, run = dt.date(2026, 4, 20), tempfile.mkdtemp(prefix="repair-")
    rows = [fact_row(day), fact_row(day)]
    incremental.seed_warehouse(spark, spark.createDataFrame(rows, FACT_SCHEMA), "wh_unrepaired", f"{run}/wh")
    monkeypatch.setattr(upkeep, "repair_buckets", lambda fact: fact.selectExpr("*", "raise_error('full disk') AS broken").drop("sources").withColumnRenamed("broken", "sources"))
    with pytest.raises(Exception):
        upkeep.repair_warehouse(spark, "wh_unrepaired", run)
    assert rows_of(read_table(spark, "wh_unrepaired")) == normalized(rows)


def test_mart_after_a_late_event_equals_a_rebuild(spark, job):
    days, run = [dt.date(2026, 4, d) for d in range(1, 6)], tempfile.mkdtemp(prefix="mart-")
    seed = lambda name, rows: incremental.seed_warehouse(spark, spark.createDataFrame(rows, FACT_SCHEMA), name, f"{run}/{name}")
    seed("wh_mart", [fact_row(d) for d in days[:2] + days[3:]])
    upkeep.refresh_mart(spark, "wh_mart", job, "mart_kept", run)
    seed("wh_mart", [fact_row(d) for d in days])
    upkeep.refresh_mart(spark, "wh_mart", job, "mart_kept", run, first=days[2])
    upkeep.refresh_mart(spark, "wh_mart", job, "mart_new", run)
    kept = rows_of(read_table(spark, "mart_kept", MART_COLUMNS))
    assert kept == rows_of(read_table(spark, "mart_new", MART_COLUMNS)) and len(kept) == 5
    assert kept[-1][2:] == (100, "a", 2, 3, 1, 0, 0, 10, 15, 0)


def test_quiet_deliveries_end_no_watch(spark, job):
    run = tempfile.mkdtemp(prefix="quiet-")
    incremental.seed_warehouse(spark, spark.createDataFrame([fact_row(dt.date(2026, 4, 30))[:13] + (dt.datetime(2026, 5, 2, 12), "Cassandra")], FACT_SCHEMA), "wh_quiet", f"{run}/wh")
    marks, log = incremental.new_mark_table(spark, run), []
    quiet = [("old1", 1, 7, "click", 3, 1, 5, "2026-04-01 10:00:00")]
    older_than_mark = [("new1", 1, 7, "click", 3, 1, 5, "2026-05-02 10:00:00")]
    for delivery in (quiet, older_than_mark, [("old2", *quiet[0][1:])], [("new2", *older_than_mark[0][1:])], [("old3", *quiet[0][1:])]):
        log += delivery
        incremental.poll(spark, lambda: spark.createDataFrame(log, TRACKING_SCHEMA), job, "wh_quiet", marks, run, interval_seconds=0)
    found = read_table(spark, "wh_quiet").where("dates >= DATE'2026-05-01'").collect()
    assert [(r.dates, r.clicks) for r in found] == [(dt.date(2026, 5, 2), 2)]


def test_restating_without_a_visitor_touches_only_their_dates(spark, job, monkeypatch):
    run = tempfile.mkdtemp(prefix="restate-")
    log = spark.createDataFrame(OLD + NEW, TRACKING_SCHEMA)
    history = [(1, dt.date(2026, 4, 1), 1, 1, 100, 5, 7, None, None, None, 2, 1.0, 2, None, "old")] * 2
    incremental.seed_warehouse(spark, spark.createDataFrame(history, FACT_SCHEMA), "wh_restated", f"{run}/wh")
    first = dt.date(2026, 5, 1)
    incremental.rebuild_dates(spark, log, job, "wh_restated", run, first, dt.date(2028, 1, 1))
    loaded = rows_of(read_table(spark, "wh_restated"))
    # Visitor 9 made all events of May 1st (a0, a3, a6), and the one a year ahead.
    visitors = spark.createDataFrame([("a0", 9), ("a3", 9), ("a6", 9), ("b2", 9), ("a1", 8)], "create_time string, visitor_id long")
    restate = lambda unwanted: upkeep.restate_without_visitors(spark, "wh_restated", log, job, visitors, unwanted, first, run)
    assert restate([]) == [] and rows_of(read_table(spark, "wh_restated")) == loaded
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "stage_rows", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            restate([9])
    assert rows_of(read_table(spark, "wh_restated")) == loaded
    assert restate([9]) == [dt.date(2026, 5, 1), dt.date(2027, 5, 2)]
    left = rows_of(read_table(spark, "wh_restated"))
    assert left == [r for r in loaded if r[1] not in (dt.date(2026, 5, 1), dt.date(2027, 5, 2))]
    restate([9])
    assert rows_of(read_table(spark, "wh_restated")) == left
