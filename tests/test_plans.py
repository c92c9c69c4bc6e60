"""Physical plans: one log scan, no Python in the row path, filters pushed into the scan."""

import contextlib
import io

from pyspark.sql import functions as F
from tables import data_dir

from hirefunnel.jobs import batch, reports
from hirefunnel.operators.prepare import dedup_events
from hirefunnel.schema import TRACKING_SCHEMA


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hourly_fact_scans_the_log_once_without_python(spark):
    plan = _plan(batch.hourly_fact_bucket_freshness(spark, data_dir("sf0.001")))
    assert plan.count("tracking.parquet") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [In(custom_track, [click,conversion,qualified,unqualified]), IsNotNull(job_id)]" in plan
    assert "SortAggregate" not in plan


def test_time_slice_is_pushed_to_the_scan(spark):
    plan = _plan(batch.events_since(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(ts,2026-05-04)" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(reports.top_jobs_per_day(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_aggregate_before_the_company_lookup(spark):
    plan = _plan(reports.company_daily_spend(spark, data_dir("sf0.001")))
    join = plan.index("BroadcastHashJoin")
    assert plan.count("tracking.parquet") == 1
    assert "HashAggregate" in plan[join:]


def test_dedup_deals_rows_out_before_it_holds_them(spark):
    # Made-up log rows; half of them are replays.
    log = spark.range(20).select(*[(F.col("id") % 10).cast(f.dataType).alias(f.name) for f in TRACKING_SCHEMA])
    found = dedup_events(log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan.split("Exchange")[1]
    assert found.count() == 10
