"""Streams keep their state in as many partitions as the cores need."""

import glob
import os
import uuid

from hirefunnel.schema import TRACKING_SCHEMA
from hirefunnel.streaming.dedup import start_dedup_stream
from hirefunnel.streaming.hourly_fact import PARTITIONS_KEY, STORES_PER_CORE


def test_state_partitions_follow_cores_not_shuffles(spark, tmp_path):
    # Events made up for the test.
    rows = [(str(uuid.uuid1()), 1, 2, "click", 3, i % 7, 5, "2026-05-04 10:00:00") for i in range(50)]
    spark.createDataFrame(rows + rows, TRACKING_SCHEMA).write.parquet(f"{tmp_path}/landing/first")
    enough, before = STORES_PER_CORE * spark.sparkContext.defaultParallelism, spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, str(enough + 7))
    try:
        query = start_dedup_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert spark.conf.get(PARTITIONS_KEY) == str(enough + 7)
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set(PARTITIONS_KEY, before)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(rows)
    assert len([p for p in glob.glob(f"{tmp_path}/checkpoint/state/0/*") if os.path.basename(p).isdigit()]) == enough
