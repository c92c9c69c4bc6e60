"""Jobs that use the log several times clean only what they need of it, once."""

import datetime as dt

from pyspark.sql import functions as F

from hirefunnel.operators import prepare
from hirefunnel.operators.model import fit_and_score
from hirefunnel.plans.incremental import log_fingerprint, refresh_rows
from hirefunnel.plans.upkeep import rows_in_buckets
from hirefunnel.schema import JOB_SCHEMA, TRACKING_SCHEMA


def test_model_reads_its_events_once(spark):
    # Made-up applications, a third of them qualified.
    kind = F.when(F.col("id") % 3 == 0, "qualified").otherwise("unqualified")
    ids = [(F.col("id") % n).alias(c) for n, c in ((7, "job_id"), (5, "publisher_id"), (3, "campaign_id"), (2, "group_id"))]
    at = F.lit("2026-05-04 10:00:00").cast("timestamp")
    events = spark.range(600).select(F.col("id").cast("string").alias("create_time"), *ids, kind.alias("custom_track"), at.alias("event_time"))
    scored = fit_and_score(events, spark.createDataFrame([], JOB_SCHEMA))
    assert "Range (" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 600


def test_only_rows_of_wanted_hours_are_restated(spark):
    # Made-up log rows: one hour of an ad, with a replay, and other hours and ads.
    row = lambda key, at, publisher=None, job=7: (key, 1, None, "click", None, job, publisher, at)
    there = [row("a", "2026-05-04 10:00:00"), row("a", "2026-05-04 10:00:00"), row("b", "2026-05-04T10:59:59.5", 0)]
    elsewhere = [row("c", "2026-05-04 11:00:00"), row("d", "2026-05-04 10:00:00", 5), row("e", None), row("f", "2026-05-04 10:00:00", job=None)]
    buckets = spark.createDataFrame([(7, dt.date(2026, 5, 4), 10, 0, 0, 0)], "job_id long, dates date, hours int, publisher_id long, campaign_id long, group_id long")
    found = rows_in_buckets(spark.createDataFrame(there + elsewhere, TRACKING_SCHEMA), buckets)
    assert sorted(tuple(r) for r in found.collect()) == sorted(there, key=lambda r: (r[0], r[6] or 0))


def test_a_load_shuffles_its_events_once(spark, monkeypatch):
    # Made-up log rows: a busy date, split over several lots, and a quiet one; every event twice, missing ids and ids of 0.
    at = lambda i: f"2026-05-0{4 if i % 10 else 5} {i % 3:02d}:00:{i % 60:02d}"
    rows = [(f"e{i}", i % 4, i % 2 or None, ("click", "qualified")[i % 2], 0, i % 5, (None, 0, 7)[i % 3], at(i)) for i in range(200)]
    log, job = spark.createDataFrame(rows + rows, TRACKING_SCHEMA), spark.createDataFrame([], JOB_SCHEMA)
    monkeypatch.setattr(prepare, "LOT_EVENTS", 100)
    first, second = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    loaded = refresh_rows(log, job, first, second, date_rows={first: 360, second: 40})
    assert loaded._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = sorted(map(str, loaded.collect()))
    assert found == sorted(map(str, refresh_rows(log, job, first, second).collect())) and len(found) > 10
    placed = prepare.counted_events(log, date_rows={first: 360, second: 40}).select("lot", F.to_date("event_time").alias("dates")).distinct()
    assert {r["dates"]: r["count"] for r in placed.groupBy("dates").count().collect()} == {first: 4, second: 1}


def test_a_log_stored_by_date_is_compared_without_reading_times(spark):
    log = spark.createDataFrame([], TRACKING_SCHEMA).withColumn("event_date", F.lit(None).cast("date"))
    compared = log_fingerprint(log).drop("latest")
    assert "RLIKE" not in compared._jdf.queryExecution().optimizedPlan().toString()
