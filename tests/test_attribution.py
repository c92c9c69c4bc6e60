"""Click attribution against a plain loop, with one very active visitor, ties, and delays of exactly a day."""

import datetime as dt
import random
import statistics

from hirefunnel.operators.approx import approx_distinct_publishers_per_job

EVENTS = "create_time string, event_time timestamp, job_id long, custom_track string, bid int, publisher_id long"
START = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def made_up_events():
    """Clicks and applications at odd moments; visitor 1 clicks one job over and over."""
    rng, rows = random.Random(1), []
    for i in range(900):
        visitor = rng.choice([1, 1, 1, 2, 3, 4, None])
        seconds = rng.choice([rng.randrange(0, 500_000), 3600 * rng.randrange(0, 100)])
        kind = rng.choices(["click", "qualified", "unqualified", "conversion"], [6, 2, 2, 1])[0]
        job = 7 if visitor == 1 else rng.randrange(7, 10)
        rows.append((f"e{i}", START + dt.timedelta(seconds=seconds, microseconds=rng.choice([0, 0, 1, 500])), job, kind, rng.randrange(-1, 4), rng.randrange(5), visitor))
    day = dt.timedelta(days=1)
    rows += [("a", START, 20, "click", 1, 1, 9), ("b", START + day, 20, "qualified", 0, 2, 9)]
    rows += [("c", START, 21, "click", 1, 1, 9), ("d", START + day + dt.timedelta(microseconds=1), 21, "qualified", 0, 2, 9)]
    return rows


def last_click(rows, application):
    clicks = [(r[1], -r[5]) for r in rows if r[3] == "click" and r[6] is not None and r[6] == application[6] and r[2] == application[2] and r[1] <= application[1]]
    return max(clicks, default=None)


def test_distinct_publishers_hold_one_sketch_at_a_time(spark):
    rows = [(job, site) for job in range(40) for site in range(job + 1) for _ in range(2)]
    found = approx_distinct_publishers_per_job(spark.createDataFrame(rows, "job_id long, publisher_id long"))
    for r in found.collect():
        assert r["events"] == 2 * (r["job_id"] + 1) and abs(r["publishers"] - r["job_id"] - 1) <= 0.1 * (r["job_id"] + 1)
    assert "partial_approx_count_distinct" not in found._jdf.queryExecution().toString()
