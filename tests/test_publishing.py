"""A publish that stops between catalog statements loses no stored date, and a rerun completes it."""

import datetime as dt
import tempfile

import pytest
from hirefunnel.sources import warehouse

SCHEMA = "job_id bigint, dates date"
DAYS = [dt.date(2026, 5, d) for d in range(1, 5)]


class Stopped(Exception):
    pass


class StoppingSession:
    """A session whose catalog changes fail from the n-th on, as if the process had been stopped."""

    def __init__(self, spark, changes):
        self.spark, self.left = spark, changes

    def sql(self, text):
        if text.startswith("ALTER TABLE"):
            self.left -= 1
            if self.left < 0:
                raise Stopped
        return self.spark.sql(text)

    def __getattr__(self, name):
        return getattr(self.spark, name)


def stage(spark, name, run, rows):
    schema = spark.createDataFrame([], SCHEMA).schema
    warehouse.stage_rows(spark, spark.createDataFrame(rows, SCHEMA), name, f"{run}/{name}", schema)


@pytest.mark.parametrize("changes", range(5))
def test_stop_between_statements(spark, changes):
    run, table = tempfile.mkdtemp(prefix="publish-"), f"published_{changes}"
    stage(spark, table, run, [(1, d) for d in DAYS[:3]])
    stage(spark, f"{table}_new", run, [(2, DAYS[0]), (2, DAYS[1]), (2, DAYS[3])])
    publish = lambda session: warehouse.publish_partitions(session, table, f"{table}_new", f"{run}/{table}_new", DAYS)
    read = lambda: sorted(tuple(r) for r in spark.table(table).collect())
    if changes < 4:
        with pytest.raises(Stopped):
            publish(StoppingSession(spark, changes))
        spark.catalog.refreshTable(table)
        assert {d for _, d in read()} >= set(DAYS[:3])
    publish(spark)
    assert read() == [(2, DAYS[0]), (2, DAYS[1]), (2, DAYS[3])]


def test_finding_a_partition_runs_no_job(spark):
    run, table = tempfile.mkdtemp(prefix="publish-"), "located"
    stage(spark, table, run, [(1, d) for d in DAYS])
    spark.sparkContext.setJobGroup("locating", "")
    try:
        assert warehouse.partition_location(spark, table, DAYS[1]).endswith(f"dates={DAYS[1]}")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("locating")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
