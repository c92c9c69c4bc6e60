"""Event keys packed for the shuffle, and what the counted events and the model gain from it."""

from hirefunnel.functions import packed_key, unpacked_key
from hirefunnel.operators.prepare import counted_events
from hirefunnel.schema import TRACKING_SCHEMA


def test_packed_keys_give_every_text_back(spark):
    # Keys made up for the test: plain, upper-case, broken, empty, and one that looks like a packed key.
    plain = "322d04df-474c-11f1-99d8-0b0000005a07"
    texts = [plain, plain.upper(), plain[:-1], plain + "\n", "", "\x01" + "x" * 16, "khóa"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("k", packed_key("t"))
    found = rows.select("t", "k", unpacked_key("k").alias("back")).collect()
    assert all(r["t"] == r["back"] for r in found)
    assert len({bytes(r["k"]) for r in found}) == len(texts)
    assert len(found[0]["k"]) == 17


def test_dedup_holds_one_buffer_for_each_column(spark):
    # Two made-up events, one of them replayed.
    row = lambda key: (key, None, 2, "click", None, 7, 5, "2026-05-04 10:00:00")
    events = counted_events(spark.createDataFrame([row("a"), row("a"), row("b")], TRACKING_SCHEMA))
    assert sorted(r["create_time"] for r in events.collect()) == ["a", "b"]
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "valueSet" not in plan and "SortAggregate" not in plan
