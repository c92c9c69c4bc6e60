"""The hourly fact and its building blocks against their SQL statements and hand-derived rows."""

import datetime as dt

import pytest
from tables import data_dir, duck
from support import assert_same_rows, duck_rows

from hirefunnel.jobs import batch
from hirefunnel.operators import metrics_sql, prepare_sql
from hirefunnel.operators.prepare import counted_events
from hirefunnel.operators.warehouse import hourly_fact
from hirefunnel.schema import FACT_COLUMNS

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (batch.hourly_fact_batch, metrics_sql.HOURLY_FACT_BATCH_SQL),
    (batch.hourly_fact_no_freshness, metrics_sql.HOURLY_FACT_NO_FRESHNESS_SQL),
    (batch.hourly_fact_bucket_freshness, metrics_sql.HOURLY_FACT_BUCKET_FRESHNESS_SQL),
    (batch.hourly_funnel, metrics_sql.HOURLY_FUNNEL_SQL),
    (batch.attach_company, metrics_sql.ATTACH_COMPANY_SQL),
    (batch.merge_metrics, metrics_sql.MERGE_METRICS_SQL),
    (batch.attach_freshness, metrics_sql.ATTACH_FRESHNESS_SQL),
    (batch.click_metrics, metrics_sql.CLICK_METRICS_SQL),
    (batch.conversion_counts, metrics_sql.CONVERSION_COUNTS_SQL),
    (batch.qualified_counts, metrics_sql.QUALIFIED_COUNTS_SQL),
    (batch.unqualified_counts, metrics_sql.UNQUALIFIED_COUNTS_SQL),
    (batch.entity_updated_at, metrics_sql.ENTITY_UPDATED_AT_SQL),
    (batch.clean_events, prepare_sql.CLEAN_EVENTS_SQL),
    (batch.event_scan, prepare_sql.EVENT_SCAN_SQL),
    (batch.job_dimension_scan, metrics_sql.JOB_DIMENSION_SCAN_SQL),
    (batch.drop_jobless_events, prepare_sql.DROP_JOBLESS_EVENTS_SQL),
    (batch.event_type_filter, prepare_sql.EVENT_TYPE_FILTER_SQL),
    (batch.null_id_defaults, prepare_sql.NULL_ID_DEFAULTS_SQL),
    (batch.time_buckets, prepare_sql.TIME_BUCKETS_SQL),
    (batch.event_dedup, prepare_sql.EVENT_DEDUP_SQL),
    (batch.events_since, prepare_sql.EVENTS_SINCE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    result = job(spark, data_dir(folder))
    assert_same_rows(result, duck_rows(duck(data_dir(folder)), sql))


def _golden_inputs(spark):
    # Hand-made rows covering the funnel's rules: hour edges, a NULL click bid,
    # NULL ids sharing a bucket with real zeros, a jobless row, ignored types
    # and an event whose job is missing from the dimension.
    def t(n, ts, job, track, bid, camp, grp, pub):
        return (f"id-{n}", bid, camp, track, grp, job, pub, ts)

    rows = [
        t(1, "2024-01-01 10:00:00", 1, "click", 1, 10, 100, 7),
        t(2, "2024-01-01 10:10:00", 1, "click", None, 10, 100, 7),
        t(3, "2024-01-01 10:20:00", 1, "conversion", 1, 10, 100, 7),
        t(4, "2024-01-01 10:59:59", 1, "qualified", 0, 10, 100, 7),
        t(5, "2024-01-01 11:00:00", 1, "unqualified", 1, 10, 100, 7),
        t(6, "2024-01-01 11:05:00", 2, "click", 1, None, None, None),
        t(7, "2024-01-01 11:05:00", 2, "click", 1, 0, 0, 0),
        t(8, "2024-01-01 11:10:00", None, "click", 1, 10, 100, 7),
        t(9, "2024-01-01 12:15:00", 1, "view", 1, 10, 100, 7),
        t(10, "2024-01-01 12:20:00", 1, "Click", 1, 10, 100, 7),
        t(11, "2024-01-01 12:25:00", 1, None, 1, 10, 100, 7),
        t(12, "2024-01-02 00:00:00", 9, "conversion", None, 30, 300, 8),
    ]
    rows.append(rows[0])  # a replayed copy counts once
    from hirefunnel.schema import JOB_SCHEMA, TRACKING_SCHEMA

    tracking = spark.createDataFrame(rows, TRACKING_SCHEMA)
    job = spark.createDataFrame(
        [(1, 500, 999, 99, "a", None), (2, 600, None, 20, "b", None), (3, 700, 300, 30, "c", None)],
        JOB_SCHEMA,
    )
    return tracking, job


def test_golden_case(spark):
    tracking, job = _golden_inputs(spark)
    fact = hourly_fact(counted_events(tracking), job, "entity")
    ts = dt.datetime(2024, 1, 1, 11, 0, 0)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    expected = [
        (1, d1, 10, 7, 500, 10, 100, None, 1, 1, 2, 0.5, 1, ts, "Cassandra"),
        (1, d1, 11, 7, 500, 10, 100, 1, None, None, None, None, None, ts, "Cassandra"),
        (2, d1, 11, 0, 600, 0, 0, None, None, None, 2, 1.0, 2, None, "Cassandra"),
        (9, d2, 0, 8, None, 30, 300, None, None, 1, None, None, None, None, "Cassandra"),
    ]
    assert_same_rows(fact, expected, FACT_COLUMNS)


def test_batch_rerun_replaces(spark):
    from hirefunnel.plans.batch import load_hourly_fact

    tracking, job = _golden_inputs(spark)
    import tempfile

    where = tempfile.mkdtemp(prefix="fact-")
    load_hourly_fact(spark, tracking, job, "golden_fact", where)
    again = load_hourly_fact(spark, tracking, job, "golden_fact", where)
    assert again.count() == 4
