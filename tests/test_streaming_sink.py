"""The streaming fact's sink: change partitions per micro-batch, compaction and the current view."""

import datetime as dt
import tempfile

from support import normalized

from hirefunnel.schema import JOB_SCHEMA
from hirefunnel.sources.warehouse import create_partitioned_table, read_table
from hirefunnel.streaming import hourly_fact

TOTALS = (
    "job_id bigint, dates date, hours int, publisher_id bigint, campaign_id bigint, group_id bigint,"
    " bid_set double, clicks bigint, spend_hour bigint, conversions bigint, qualified bigint,"
    " unqualified bigint, updated_at timestamp"
)


def _totals(spark, rows):
    return spark.createDataFrame(rows, TOTALS)


def test_changes_compaction_and_current_view(spark):
    run = tempfile.mkdtemp(prefix="sink-")
    sink = hourly_fact.fact_sink("sink_fact", run)
    create_partitioned_table(spark, sink.table, f"{run}/{sink.table}")
    job = spark.createDataFrame([(1, 100, None, None, "a", None)], JOB_SCHEMA)
    # Made-up running totals of two micro-batches.
    d1, d2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    t = dt.datetime(2026, 5, 1, 10, 5)
    b0 = [(1, d1, 10, 5, 7, 3, 1.0, 1, 1, None, None, None, t)]
    b1 = [
        (1, d1, 10, 5, 7, 3, 0.5, 2, 1, None, None, None, t + dt.timedelta(minutes=9)),
        (2, d2, 0, 5, 7, 3, None, None, None, 1, None, None, t + dt.timedelta(days=1)),
    ]
    hourly_fact.write_changes(spark, _totals(spark, b0), job, sink, 0)
    hourly_fact.write_changes(spark, _totals(spark, b1), job, sink, 1)
    hourly_fact.write_changes(spark, _totals(spark, b1), job, sink, 1)  # a replayed micro-batch
    hourly_fact.compact(spark, sink, 0)
    assert hourly_fact.compacted_upto(spark, sink) == 0
    assert read_table(spark, sink.table).count() == 1
    want = [
        (1, d1, 10, 5, 100, 7, 3, None, None, None, 2, 0.5, 1, t + dt.timedelta(minutes=9), "Cassandra"),
        (2, d2, 0, 5, None, 7, 3, None, None, 1, None, None, None, t + dt.timedelta(days=1), "Cassandra"),
    ]
    view = hourly_fact.current_fact(spark, sink)
    assert normalized(tuple(r) for r in view.collect()) == normalized(want)
    hourly_fact.compact(spark, sink)
    hourly_fact.compact(spark, sink)
    assert normalized(tuple(r) for r in read_table(spark, sink.table).collect()) == normalized(want)
    assert normalized(tuple(r) for r in hourly_fact.current_fact(spark, sink).collect()) == normalized(want)
