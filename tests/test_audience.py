"""Visitor reports against plain loops, with machines that click most jobs, ties and clicks exactly a day apart."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from hirefunnel.operators.audience import company_click_invoices, job_recommendation_pairs
from hirefunnel.schema import JOB_SCHEMA

EVENTS = "create_time string, event_time timestamp, job_id long, custom_track string, bid int, campaign_id long"
START = dt.datetime(2026, 5, 30, 12, tzinfo=dt.timezone.utc)


def tables(spark, clicks):
    """Events and visitors of made-up clicks (visitor, job, seconds, bid)."""
    rows = [(f"e{i:05}", START + dt.timedelta(seconds=at), job, "click", bid, 1) for i, (_, job, at, bid) in enumerate(clicks)]
    seen = [(f"e{i:05}", visitor) for i, (visitor, *_) in enumerate(clicks)]
    return spark.createDataFrame(rows, EVENTS), spark.createDataFrame(seen, "create_time string, visitor_id long")


@pytest.mark.parametrize("busy_jobs", [0, 4, 15, 1000])
def test_similar_jobs_match_a_plain_loop(spark, busy_jobs):
    rng = random.Random(3)
    clicks = [(visitor, job, 0, 1) for visitor in (1, 2, 3) for job in range(60) if rng.random() < 0.5]
    clicks += [(rng.randrange(4, 60), int(60 * rng.random() ** 2), 0, 1) for _ in range(200)] + [(None, 5, 0, 1), (None, 6, 0, 1)]
    of = defaultdict(set)
    for visitor, job, *_ in clicks:
        if visitor is not None:
            of[job].add(visitor)
    expected = set()
    for job in of:
        alike = [(-len(of[job] & of[b]) / len(of[job] | of[b]), -len(of[job] & of[b]), b) for b in of if b != job and of[job] & of[b]]
        expected |= {(job, rank, b, -shared, -score) for rank, (score, shared, b) in enumerate(sorted(alike)[:4], 1)}
    found = job_recommendation_pairs(*tables(spark, clicks), k=4, busy_jobs=busy_jobs).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_repeated_clicks_are_charged_once_a_day(spark):
    day = 86400
    clicks = [(1, 1, at, 2) for at in range(0, 4 * day, 1800)] + [(1, 1, 0, 100)]  # a machine, and a tie that comes second
    clicks += [(2, 1, 0, 5), (2, 1, day - 1, 50), (2, 1, day, 7), (2, 2, 10, -1), (None, 1, 0, 3), (None, 1, 0, 3), (2, 9, 0, 4)]
    job = spark.createDataFrame([(1, 10, None, None, None, None), (2, 20, None, None, None, None)], JOB_SCHEMA)
    found = {(r.company_id, str(r.month)): (r.clicks, r.free_clicks, r.amount) for r in company_click_invoices(*tables(spark, clicks), job).collect()}
    # May ends 1.5 days after the start: the machine pays on days 0 and 1 in May, on days 2 and 3 in June.
    assert found == {
        (10, "2026-05-01"): (72 + 1 + 3 + 2, 70 + 1 + 1, 4 + 12 + 6),
        (10, "2026-06-01"): (120, 118, 4),
        (20, "2026-05-01"): (1, 0, -1),
        (None, "2026-05-01"): (1, 0, 4),
    }
