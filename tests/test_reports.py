"""Reports, data-quality checks, marks and generator pools against their SQL statements."""

import math

import pytest
from tables import data_dir, duck
from support import assert_same_rows, duck_rows

from hirefunnel.jobs import reports as jobs
from hirefunnel.operators import attribution_sql, audience_sql, marks_sql, quality_sql, reports_sql

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (jobs.daily_job_funnel, reports_sql.DAILY_JOB_FUNNEL_SQL),
    (jobs.publisher_daily_performance, reports_sql.PUBLISHER_DAILY_PERFORMANCE_SQL),
    (jobs.campaign_daily_funnel, reports_sql.CAMPAIGN_DAILY_FUNNEL_SQL),
    (jobs.cost_per_application, reports_sql.COST_PER_APPLICATION_SQL),
    (jobs.publisher_conversion_rates, reports_sql.PUBLISHER_CONVERSION_RATES_SQL),
    (jobs.hour_of_day_profile, reports_sql.HOUR_OF_DAY_PROFILE_SQL),
    (jobs.top_jobs_per_day, reports_sql.TOP_JOBS_PER_DAY_SQL),
    (jobs.rolling_7day_job_clicks, reports_sql.ROLLING_7DAY_JOB_CLICKS_SQL),
    (jobs.funnel_rollup, reports_sql.FUNNEL_ROLLUP_SQL),
    (jobs.idle_jobs, reports_sql.IDLE_JOBS_SQL),
    (jobs.company_daily_spend, reports_sql.COMPANY_DAILY_SPEND_SQL),
    (jobs.entity_last_seen, reports_sql.ENTITY_LAST_SEEN_SQL),
    (jobs.publisher_quality_score, reports_sql.PUBLISHER_QUALITY_SCORE_SQL),
    (jobs.campaign_daily_pacing, reports_sql.CAMPAIGN_DAILY_PACING_SQL),
    (jobs.late_event_report, quality_sql.LATE_EVENT_REPORT_SQL),
    (jobs.orphan_job_events, quality_sql.ORPHAN_JOB_EVENTS_SQL),
    (jobs.unknown_publisher_events, quality_sql.UNKNOWN_PUBLISHER_EVENTS_SQL),
    (jobs.event_type_mix, quality_sql.EVENT_TYPE_MIX_SQL),
    (jobs.click_spike_detection, quality_sql.CLICK_SPIKE_DETECTION_SQL),
    (jobs.publisher_hourly_bot_bursts, quality_sql.PUBLISHER_HOURLY_BOT_BURSTS_SQL),
    (jobs.last_click_attribution, attribution_sql.LAST_CLICK_ATTRIBUTION_SQL),
    (jobs.job_funnel_latency, attribution_sql.JOB_FUNNEL_LATENCY_SQL),
    (jobs.campaign_reach, audience_sql.CAMPAIGN_REACH_SQL),
    (jobs.company_click_invoices, audience_sql.COMPANY_CLICK_INVOICES_SQL),
    (jobs.job_recommendation_pairs, audience_sql.JOB_RECOMMENDATION_PAIRS_SQL),
    (jobs.fact_duplicate_buckets, quality_sql.FACT_DUPLICATE_BUCKETS_SQL),
    (jobs.fact_reconciliation, quality_sql.FACT_RECONCILIATION_SQL),
    (jobs.source_mark, marks_sql.SOURCE_MARK_SQL),
    (jobs.target_mark, marks_sql.TARGET_MARK_SQL),
    (jobs.has_new_data, marks_sql.HAS_NEW_DATA_SQL),
    (jobs.distinct_publishers, marks_sql.DISTINCT_PUBLISHERS_SQL),
    (jobs.value_pools, marks_sql.VALUE_POOLS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    result = job(spark, data_dir(folder))
    assert_same_rows(result, duck_rows(duck(data_dir(folder)), sql))


def test_empty_log_marks(spark):
    from hirefunnel.operators.marks import load_decision
    from hirefunnel.schema import FACT_SCHEMA, TRACKING_SCHEMA

    empty_log = spark.createDataFrame([], TRACKING_SCHEMA)
    empty_fact = spark.createDataFrame([], FACT_SCHEMA)
    row = load_decision(empty_log, empty_fact).collect()
    assert len(row) == 1
    assert row[0]["source_mark"] is None
    assert row[0]["has_new_data"] is False
    assert str(row[0]["target_mark"]) == "1998-01-01 23:59:59"


def _exact(folder, sql):
    return duck_rows(duck(data_dir(folder)), sql)


CLEAN = f"({__import__('hirefunnel.operators.prepare_sql', fromlist=['x']).CLEAN_EVENTS_SQL})"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_publishers_within_tolerance(spark, folder):
    got = {r["job_id"]: r for r in jobs.approx_distinct_publishers_per_job(spark, data_dir(folder)).collect()}
    exact = _exact(
        folder,
        f"SELECT job_id, count(*), count(DISTINCT publisher_id) FROM {CLEAN} GROUP BY job_id",
    )
    assert len(got) == len(exact)
    for job_id, events, publishers in exact:
        assert got[job_id]["events"] == events
        assert abs(got[job_id]["publishers"] - publishers) <= 0.1 * publishers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_click_quantiles_within_rank_tolerance(spark, folder):
    got = {r["job_id"]: r for r in jobs.approx_click_quantiles(spark, data_dir(folder)).collect()}
    series = _exact(
        folder,
        f"SELECT job_id, list(n ORDER BY n) FROM (SELECT job_id, CAST(event_time AS DATE), "
        f"hour(event_time), count(*) AS n FROM {CLEAN} WHERE custom_track = 'click' GROUP BY ALL) "
        f"GROUP BY job_id",
    )
    assert len(got) == len(series)
    for job_id, values in series:
        n = len(values)
        assert got[job_id]["hours_with_clicks"] == n
        for q, name in ((0.5, "p50_clicks"), (0.95, "p95_clicks")):
            v = got[job_id][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{name} {v} is not a value of the series"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_publishers_within_tolerance(spark, folder):
    got = jobs.approx_top_publishers(spark, data_dir(folder)).orderBy("rank").collect()
    exact = dict(
        _exact(folder, f"SELECT publisher_id, count(*) FROM {CLEAN} WHERE custom_track = 'click' GROUP BY 1")
    )
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[: len(got)][-1]
    assert [r["rank"] for r in got] == list(range(1, min(10, len(exact)) + 1))
    for r in got:
        assert abs(r["est_clicks"] - exact[r["publisher_id"]]) <= 0.001 * n
        assert exact[r["publisher_id"]] >= tenth - 0.002 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sampled_daily_funnel_within_tolerance(spark, folder):
    p = 0.05
    got = jobs.sampled_daily_funnel(spark, data_dir(folder), fraction=p, seed=7).collect()
    again = jobs.sampled_daily_funnel(spark, data_dir(folder), fraction=p, seed=7).collect()
    assert sorted(got) == sorted(again)
    exact = {
        d: (c, v, a)
        for d, c, v, a in _exact(
            folder,
            f"SELECT CAST(event_time AS DATE), count(*) FILTER (WHERE custom_track='click'),"
            f" count(*) FILTER (WHERE custom_track='conversion'),"
            f" count(*) FILTER (WHERE custom_track IN ('qualified','unqualified')) FROM {CLEAN} GROUP BY 1",
        )
    }
    for r in got:
        for est, x in zip((r["est_clicks"], r["est_conversions"], r["est_applications"]), exact[r["dates"]]):
            assert abs(est - x) <= 4 * math.sqrt(x * (1 - p) / p) + 1 / p
