"""Operator paths the test tables never reach: huge copy groups, large lookups, odd texts."""

import datetime as dt

from pyspark.sql import functions as F

from hirefunnel.operators.joins import has_at_most, join_lookup
from hirefunnel.operators.validation import EXPAND_CHUNK, classify_rows, expand_copies
from hirefunnel.schema import TRACKING_SCHEMA


def test_expand_copies_spreads_a_huge_group(spark):
    n = EXPAND_CHUNK * 2 + 123
    df = spark.createDataFrame([("hot", n), ("cold", 3)], "key string, copies bigint")
    out = expand_copies(df, "copies")
    got = out.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("copy").alias("d"), F.min("copy"), F.max("copy")
    )
    rows = {r["key"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {"hot": (n, n, 0, n - 1), "cold": (3, 3, 0, 2)}


def test_classify_rows_one_replay_per_extra_copy(spark):
    # Made-up log rows: one event logged four times, one with a broken time, one without a job.
    base = ("c1", 1, 5, "click", 3, 7, 9, "2026-05-04 10:00:00")
    rows = [base] * 4 + [
        ("c2", 1, 5, "click", 3, 7, 9, "31/05/2026 14:02:11"),
        ("c3", 1, 5, "click", 3, None, 9, "2026-05-04 10:00:00"),
        ("c4", 1, 5, "Click", 3, 7, 9, "2026-05-04T10:00:00.5"),
        ("C1", 1, 5, "click", 3, 7, 9, "2026-05-04 10:00:00"),
    ]
    verdicts = classify_rows(spark.createDataFrame(rows, TRACKING_SCHEMA))
    got = sorted((r["create_time"], r["reason"] or "") for r in verdicts.collect())
    assert got == sorted(
        [("c1", ""), ("c1", "replay"), ("c1", "replay"), ("c1", "replay"),
         ("c2", "bad_ts"), ("c3", "no_job"), ("c4", "unknown_type"), ("C1", "")]
    )


def test_lookup_join_same_rows_with_or_without_broadcast(spark):
    big = spark.range(5000).select((F.col("id") % 700).alias("k"), F.col("id").alias("v"))
    small = spark.range(600).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert has_at_most(small, 600) and not has_at_most(small, 599)
    broadcast = sorted(join_lookup(big, small, "k", "left", max_rows=10_000).collect())
    shuffled = sorted(join_lookup(big, small, "k", "left", max_rows=10).collect())
    assert broadcast == shuffled and len(broadcast) == 5000


def test_event_time_parse_accepts_only_the_log_forms(spark):
    from hirefunnel.functions import parse_event_time

    cases = {
        "2026-05-04 10:00:00": dt.datetime(2026, 5, 4, 10, 0, 0),
        "2026-05-04T10:00:00": dt.datetime(2026, 5, 4, 10, 0, 0),
        "2026-05-04 10:00:00.123456": dt.datetime(2026, 5, 4, 10, 0, 0, 123456),
        "2026-05-04T23:59:59.9": dt.datetime(2026, 5, 4, 23, 59, 59, 900000),
        "2026-05-04": None,
        "2026-05-04 10:00:00Z": None,
        " 2026-05-04 10:00:00": None,
        "2026-13-01 25:61:00": None,
        "0000-00-00 00:00:00": None,
        "31/05/2026 14:02:11": None,
        "null": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ts string")
    got = {r["ts"]: r["t"] for r in df.select("ts", parse_event_time("ts").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_declared_schema_read_rejects_other_types(spark):
    import tempfile

    import pytest

    from hirefunnel.sources.tables import SchemaMismatch, read_declared

    where = tempfile.mkdtemp(prefix="schema-") + "/log"
    # A made-up log whose bid column was stored as text.
    spark.createDataFrame(
        [("c1", "1", 5, "click", 3, 7, 9, "2026-05-04 10:00:00")],
        "create_time string, bid string, campaign_id bigint, custom_track string, group_id bigint,"
        " job_id bigint, publisher_id bigint, ts string",
    ).write.parquet(where)
    with pytest.raises(SchemaMismatch, match="bid"):
        read_declared(spark, where, TRACKING_SCHEMA)
    missing = tempfile.mkdtemp(prefix="schema-") + "/log"
    spark.createDataFrame([("c1",)], "create_time string").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing"):
        read_declared(spark, missing, TRACKING_SCHEMA)


def test_any_data_source_by_name_round_trips(spark):
    import tempfile

    from hirefunnel.sources.tables import read_declared, write_rows

    # A made-up log row written and read back through the JSON source.
    rows = [("c1", 1, 5, "click", 3, 7, 9, "2026-05-04 10:00:00"), ("c2", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, TRACKING_SCHEMA)
    where = tempfile.mkdtemp(prefix="json-") + "/log"
    write_rows(df, "json", "errorifexists", where)
    back = read_declared(spark, where, TRACKING_SCHEMA, fmt="json")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_streaming_state_provider_is_kept_when_chosen(spark):
    from hirefunnel.streaming.hourly_fact import ROCKSDB_PROVIDER, STATE_STORE_KEY, use_rocksdb_state

    before = spark.conf.get(STATE_STORE_KEY, None)
    try:
        spark.conf.set(STATE_STORE_KEY, "org.example.ChosenProvider")
        use_rocksdb_state(spark)
        assert spark.conf.get(STATE_STORE_KEY) == "org.example.ChosenProvider"
        spark.conf.unset(STATE_STORE_KEY)
        use_rocksdb_state(spark)
        assert spark.conf.get(STATE_STORE_KEY) == ROCKSDB_PROVIDER
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)
