"""Property test: the hourly fact equals a brute-force computation on random small logs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from support import normalized

from hirefunnel.operators.prepare import counted_events
from hirefunnel.operators.warehouse import hourly_fact
from hirefunnel.schema import JOB_SCHEMA, TRACKING_SCHEMA

TYPES = ["click", "conversion", "qualified", "unqualified", "Click", " click", "view", None]
TIMES = [
    "2026-05-04 10:00:00",
    "2026-05-04 10:59:59",
    "2026-05-04T11:00:00",
    "2026-05-04 11:30:00.250000",
    "2026-05-05 00:00:00",
    "2026-13-01 25:61:00",
    "31/05/2026 14:02:11",
    "",
    None,
]

# Made-up log rows; each may be replayed as exact copies.
row = st.tuples(
    st.sampled_from([None, 0, 1, 2, 3]),  # bid
    st.sampled_from([None, 0, 7]),  # campaign_id
    st.sampled_from(TYPES),
    st.sampled_from([None, 0, 5]),  # group_id
    st.sampled_from([None, 1, 2, 9]),  # job_id (9 has no job row)
    st.sampled_from([None, 0, 4]),  # publisher_id
    st.sampled_from(TIMES),
    st.integers(min_value=1, max_value=3),  # copies
)


def _parse(ts):
    if ts is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(ts, fmt)
        except ValueError:
            pass
    return None


def brute_force(events, companies):
    buckets = defaultdict(list)
    seen = set()
    for e in events:
        ct, bid, camp, track, grp, job, pub, ts = e
        if ct in seen:
            continue
        seen.add(ct)
        t = _parse(ts)
        if t is None or job is None or track not in ("click", "conversion", "qualified", "unqualified"):
            continue
        if track == "click" and bid is None:
            bid = 0
        key = (job, t.date(), t.hour, pub or 0, camp or 0, grp or 0)
        buckets[key].append((track, bid, t))
    entity_unq = defaultdict(lambda: None)
    for (job, d, h, pub, camp, grp), evs in buckets.items():
        for track, _, t in evs:
            if track == "unqualified":
                k = (job, pub, camp, grp)
                entity_unq[k] = t if entity_unq[k] is None else max(entity_unq[k], t)
    out = []
    for (job, d, h, pub, camp, grp), evs in buckets.items():
        def n(tr):
            c = sum(1 for e in evs if e[0] == tr)
            return c or None

        clicks = [e[1] for e in evs if e[0] == "click"]
        out.append((
            job, d, h, pub, companies.get(job), camp, grp,
            n("unqualified"), n("qualified"), n("conversion"), n("click"),
            sum(clicks) / len(clicks) if clicks else None, sum(clicks) if clicks else None,
            entity_unq[(job, pub, camp, grp)], "Cassandra",
        ))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_hourly_fact_matches_brute_force(spark, rows):
    events = []
    for i, (bid, camp, track, grp, job, pub, ts, copies) in enumerate(rows):
        events += [(f"ev-{i}", bid, camp, track, grp, job, pub, ts)] * copies
    companies = {1: 10, 2: None}
    tracking = spark.createDataFrame(events, TRACKING_SCHEMA)
    job = spark.createDataFrame([(1, 10, 3, 4, "a", None), (2, None, None, None, "b", None)], JOB_SCHEMA)
    got = hourly_fact(counted_events(tracking), job, "entity").collect()
    assert normalized(tuple(r) for r in got) == normalized(brute_force(events, companies))
