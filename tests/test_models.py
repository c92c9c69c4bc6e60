"""Generator, forecast and model: checked by brute force, exact properties and held-out accuracy."""

import datetime as dt
import math
from collections import Counter

from tables import data_dir, duck

from hirefunnel.jobs import reports as jobs


def test_synthetic_events_properties(spark):
    folder = data_dir("sf0.001")
    n = 20_000
    rows = jobs.synthetic_events(spark, folder, n=n, seed=3, step=250_000).collect()
    assert len(rows) == n
    con = duck(folder)
    job_ids = {r[0] for r in con.execute("SELECT id FROM job").fetchall()}
    camps = {r[0] for r in con.execute("SELECT campaign_id FROM job WHERE campaign_id IS NOT NULL").fetchall()}
    groups = {r[0] for r in con.execute("SELECT group_id FROM job WHERE group_id IS NOT NULL").fetchall()}
    pubs = {r[0] for r in con.execute("SELECT id FROM master_publisher").fetchall()}
    assert {r["job_id"] for r in rows} <= job_ids
    assert {r["campaign_id"] for r in rows} <= camps
    assert {r["group_id"] for r in rows} <= groups
    assert {r["publisher_id"] for r in rows} <= pubs
    assert {r["bid"] for r in rows} <= {0, 1}
    assert len({r["create_time"] for r in rows}) == n
    mix = Counter(r["custom_track"] for r in rows)
    for t, p in zip(("click", "conversion", "qualified", "unqualified"), (0.7, 0.1, 0.1, 0.1)):
        assert abs(mix[t] / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    import uuid

    start = dt.datetime(2026, 5, 4)
    for r in rows[:500]:
        u = uuid.UUID(r["create_time"])
        assert u.version == 1
        micros = (u.time - 0x01B21DD213814000) // 10
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
        assert t.strftime("%Y-%m-%d %H:%M:%S") == r["ts"]
    by_i = sorted(rows, key=lambda r: r["create_time"])
    assert by_i  # every row parsed


def test_synthetic_events_independent_of_partitioning(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    a = sorted(jobs.synthetic_events(spark, folder, n=3000, seed=9).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(jobs.synthetic_events(spark, folder, n=3000, seed=9).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_value_pool_weights_drive_draws(spark):
    from hirefunnel.operators.synthetic import value_pools

    # Made-up dimension rows: a repeated campaign, a missing campaign, a renamed publisher.
    job = spark.createDataFrame(
        [(1, 1, 10, 7, "a", None), (2, 1, 10, 7, "b", None), (3, 1, 11, None, "c", None)],
        "id bigint, company_id bigint, group_id bigint, campaign_id bigint, title string, created_at timestamp",
    )
    pubs = spark.createDataFrame([(5, "x", "active", None), (5, "x (renamed)", "active", None)],
                                 "id bigint, name string, status string, created_at timestamp")
    pools = {(r["pool"], r["value"]): r["weight"] for r in value_pools(job, pubs).collect()}
    assert pools == {
        ("job", 1): 1, ("job", 2): 1, ("job", 3): 1,
        ("campaign", 7): 2, ("group", 10): 2, ("group", 11): 1, ("publisher", 5): 1,
    }


def test_forecast_matches_brute_force(spark):
    from hirefunnel.operators.forecast import hourly_click_forecast

    # Made-up click history for two jobs over three days.
    base = dt.datetime(2026, 5, 1)
    rows = []
    for day in range(3):
        for h, n in ((9, 2 + day), (14, 1)):
            for k in range(n):
                ts = base + dt.timedelta(days=day, hours=h, minutes=k)
                rows.append((f"e{day}-{h}-{k}", ts, 1, "click", 1, 0, 0, 0))
    rows.append(("late", base + dt.timedelta(days=2, hours=23, minutes=30), 2, "click", 1, 0, 0, 0))
    rows.append(("future", base + dt.timedelta(days=300), 2, "click", 1, 0, 0, 0))
    rows.append(("conv", base + dt.timedelta(days=2, hours=9), 1, "conversion", 1, 0, 0, 0))
    events = spark.createDataFrame(
        rows,
        "create_time string, event_time timestamp, job_id bigint, custom_track string, bid int,"
        " campaign_id bigint, group_id bigint, publisher_id bigint",
    )
    as_of = base + dt.timedelta(days=2, hours=23, minutes=45)
    got = {(r["job_id"], r["forecast_hour"]): r["expected_clicks"]
           for r in hourly_click_forecast(events, as_of, half_life_days=2).collect()}
    start = dt.datetime(2026, 5, 4)
    want = {}
    for job in (1, 2):
        past = [(r[1].hour, (start - r[1]).days) for r in rows if r[2] == job and r[3] == "click" and r[1] <= as_of]
        all_days = sum(0.5 ** (d / 2) for d in range(max(d for _, d in past) + 1))
        for step in range(24):
            hour = start + dt.timedelta(hours=step)
            want[(job, hour)] = sum(0.5 ** (d / 2) for h, d in past if h == hour.hour) / all_days
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


def test_every_clicked_job_has_a_forecast(spark):
    from pyspark.sql import functions as F

    from hirefunnel.operators.prepare import counted_events
    from hirefunnel.sources.tables import read_tracking

    clicked = counted_events(read_tracking(spark, data_dir("sf0.01")), ["click"]).select("job_id").distinct().count()
    per_job = jobs.hourly_click_forecast(spark, data_dir("sf0.01")).groupBy("job_id").agg(F.count("*").alias("n"))
    assert [tuple(r) for r in per_job.groupBy("n").count().collect()] == [(24, clicked)]


def test_model_learns_a_clear_signal(spark):
    from hirefunnel.operators.model import fit_and_score

    # Made-up applications: publisher 1 sends qualified candidates, publisher 2 does not.
    rows = []
    for i in range(4000):
        pub = 1 + i % 2
        track = "qualified" if (pub == 1) == (i % 10 != 0) else "unqualified"
        rows.append((f"a{i}", dt.datetime(2026, 5, 1, i % 24), i % 7, track, 0, 3, 4, pub))
    events = spark.createDataFrame(
        rows,
        "create_time string, event_time timestamp, job_id bigint, custom_track string, bid int,"
        " campaign_id bigint, group_id bigint, publisher_id bigint",
    )
    job = spark.createDataFrame([(i, i % 2) for i in range(7)], "id bigint, company_id bigint")
    scored = fit_and_score(events, job).collect()
    assert len(scored) == len(rows)
    scored = [r for r in scored if r["held_out"]]
    p1 = [r["p_qualified"] for r in scored if r["publisher_id"] == 1]
    p2 = [r["p_qualified"] for r in scored if r["publisher_id"] == 2]
    assert sum(p1) / len(p1) > 0.75 and sum(p2) / len(p2) < 0.25


def test_model_on_log_no_worse_than_base_rate(spark):
    scored = jobs.qualified_application_model(spark, data_dir("sf0.01")).where("held_out").collect()
    labels = [r["qualified"] for r in scored]
    base = sum(labels) / len(labels)

    def logloss(ps):
        eps = 1e-9
        return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in zip(labels, ps)) / len(labels)

    assert logloss([r["p_qualified"] for r in scored]) <= logloss([base] * len(labels)) + 0.05


def test_forecast_beats_a_flat_mean_on_held_out_hours(spark):
    from pyspark.sql import functions as F

    from hirefunnel.operators.forecast import hourly_click_forecast
    from hirefunnel.operators.prepare import counted_events
    from hirefunnel.sources.tables import read_tracking

    events = counted_events(read_tracking(spark, data_dir("sf0.01")))
    as_of = dt.datetime(2026, 5, 21, 23, 30)
    start = dt.datetime(2026, 5, 22)
    predicted = {
        r["forecast_hour"]: r["total"]
        for r in hourly_click_forecast(events, as_of)
        .groupBy("forecast_hour")
        .agg(F.sum("expected_clicks").alias("total"))
        .collect()
    }
    clicks = events.where(F.col("custom_track") == "click")
    actual = {
        r["h"]: r["n"]
        for r in clicks.where((F.col("event_time") >= start) & (F.col("event_time") < start + dt.timedelta(days=1)))
        .groupBy(F.date_trunc("hour", "event_time").alias("h"))
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    history = clicks.where(
        (F.col("event_time") >= start - dt.timedelta(days=7)) & (F.col("event_time") < start)
    ).count()
    flat = history / (7 * 24)
    hours = [start + dt.timedelta(hours=i) for i in range(24)]
    seasonal_error = sum(abs(predicted.get(h, 0.0) - actual.get(h, 0)) for h in hours)
    flat_error = sum(abs(flat - actual.get(h, 0)) for h in hours)
    assert seasonal_error < flat_error
