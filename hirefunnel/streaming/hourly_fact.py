"""The hourly fact kept current from the log stream, upserting changed buckets.

State holds one deduplication key per event and one aggregate per bucket.
There is no event-time watermark: the log carries events days late and a
few with times a year ahead, and none may be dropped, so bucket state is
kept for the life of the query. Each micro-batch emits the buckets it
changed with their running totals, and the sink appends just those rows to
a change table, as that micro-batch's own partition: the cost per
micro-batch follows the changes, not the size of a day. Every
``compact_every`` micro-batches the pending changes are folded into the
date-partitioned warehouse table (staged, then the partitions repointed).
Readers who need the very latest figures between compactions use
:func:`current_fact`. Writing the same totals twice gives the same rows,
which makes a replayed micro-batch harmless.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.functions import packed_key, parse_event_time, uuid_v1_time
from hirefunnel.operators.metrics import FUNNEL_METRICS, _is
from hirefunnel.operators.prepare import default_bid, with_buckets
from hirefunnel.operators.warehouse import attach_company, to_warehouse_layout
from hirefunnel.schema import (
    BUCKET_KEY,
    CLICK,
    FACT_COLUMNS,
    CONVERSION,
    DEFAULTED_IDS,
    EVENT_TYPES,
    QUALIFIED,
    TRACKING_SCHEMA,
    UNQUALIFIED,
)
from hirefunnel.sources.session import new_table_name
from hirefunnel.sources.warehouse import create_partitioned_table, publish_partitions, stage_rows

DEFAULT_TRIGGER = "10 seconds"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STORES_PER_CORE = 2


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than on the JVM heap.

    The dedup keys and bucket totals grow with the log, so heap-backed state
    would not hold at scale. A provider the session already chose is kept:
    a query must restart with the provider its checkpoint was written with.
    Unless the session asks for it, the store doesn't count its rows, which
    would cost a lookup before every write. Each micro-batch saves only what it
    changed; whole snapshots are saved now and then, in the background.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(COUNT_STATE_KEY, None) is None:
        spark.conf.set(COUNT_STATE_KEY, "false")
    if spark.conf.get(CHANGELOG_KEY, None) is None:
        spark.conf.set(CHANGELOG_KEY, "true")


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give streams started inside ``STORES_PER_CORE`` state partitions for each core, or the session's shuffle partitions if fewer.

    Every micro-batch opens and saves each partition's state, however few rows it
    has for it, so partitions beyond what the cores need only add to its time.
    A stream keeps the number from its first start in its checkpoint.
    """
    before = spark.conf.get(PARTITIONS_KEY)
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = int(before)  # a remote (Spark Connect) session doesn't tell
    spark.conf.set(PARTITIONS_KEY, str(min(int(before), STORES_PER_CORE * cores)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_KEY, before)


def read_log_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New log files under ``landing`` as a stream, with the declared log schema."""
    reader = spark.readStream.schema(TRACKING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def counted_event_stream(stream: DataFrame) -> DataFrame:
    """The counted events of a log stream, ``create_time`` packed; replays are dropped against all earlier keys."""
    return counted_rows(stream).withColumn("create_time", packed_key("create_time")).dropDuplicates(["create_time"])


def counted_rows(stream: DataFrame) -> DataFrame:
    """The log rows that hold counted events, replays included."""
    rows = stream.where(
        F.col("custom_track").isin(*EVENT_TYPES) & F.col("job_id").isNotNull()
    ).withColumn("event_time", parse_event_time("ts"))
    return rows.where(F.col("event_time").isNotNull()).select(
        "create_time",
        "event_time",
        "job_id",
        "custom_track",
        default_bid(F.col("custom_track"), F.col("bid")).alias("bid"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in DEFAULTED_IDS],
    )


def bucket_totals(events: DataFrame) -> DataFrame:
    """Running bucket totals; ``updated_at`` is the bucket's latest event time."""
    click_bid = F.when(_is(CLICK), F.col("bid"))
    return with_buckets(events).groupBy(*BUCKET_KEY).agg(
        F.avg(click_bid).alias("bid_set"),
        F.sum(F.when(_is(CLICK), 1)).alias("clicks"),
        F.sum(click_bid).alias("spend_hour"),
        F.sum(F.when(_is(CONVERSION), 1)).alias("conversions"),
        F.sum(F.when(_is(QUALIFIED), 1)).alias("qualified"),
        F.sum(F.when(_is(UNQUALIFIED), 1)).alias("unqualified"),
        F.max("event_time").alias("updated_at"),
    )


DEFAULT_COMPACT_EVERY = 30
BATCH_COLUMN = "batch_id"


@dataclass
class FactSink:
    """Where the streaming fact lands.

    ``table`` is the date-partitioned warehouse table. ``changes`` holds each
    micro-batch's changed buckets (running totals), partitioned by batch id;
    ``compactions`` records how far the changes were folded into the table.
    """

    table: str
    changes: str
    compactions: str
    run_dir: str


def fact_sink(table: str, run_dir: str) -> FactSink:
    return FactSink(table, f"{run_dir}/{table}_changes", f"{run_dir}/{table}_compactions", run_dir)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_changes(
    spark: SparkSession, changed: DataFrame, job: DataFrame, sink: FactSink, batch_id: int
) -> None:
    """Append one micro-batch's changed buckets, enriched, as the batch's own partition.

    The partition is overwritten if the micro-batch runs again, so a replay
    after a failure leaves the same rows. The cost is the changed buckets only.
    """
    fact = to_warehouse_layout(
        attach_company(changed.select(*BUCKET_KEY, *FUNNEL_METRICS, "updated_at"), job)
    ).withColumn(BATCH_COLUMN, F.lit(batch_id))
    fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        BATCH_COLUMN
    ).parquet(sink.changes)


def compacted_upto(spark: SparkSession, sink: FactSink) -> int:
    """The last micro-batch folded into the warehouse table, or -1."""
    done = _read_or_none(spark, sink.compactions)
    if done is None:
        return -1
    upto = done.agg(F.max("upto")).first()[0]
    return -1 if upto is None else upto


def latest_changes(
    spark: SparkSession, sink: FactSink, after: int, upto: int | None = None
) -> DataFrame | None:
    """The latest running totals per bucket among micro-batches in ``(after, upto]``."""
    changes = _read_or_none(spark, sink.changes)
    if changes is None:
        return None
    window = F.col(BATCH_COLUMN) > after
    if upto is not None:
        window = window & (F.col(BATCH_COLUMN) <= upto)
    latest = (
        changes.where(window)
        .groupBy(*BUCKET_KEY)
        .agg(F.max_by(F.struct(*FACT_COLUMNS), BATCH_COLUMN).alias("row"))
    )
    return latest.select("row.*")


def compact(spark: SparkSession, sink: FactSink, upto: int | None = None) -> None:
    """Fold pending changes up to micro-batch ``upto`` (all when None) into the warehouse table.

    The dates the changes touch are restaged (their stored rows minus the
    changed buckets, plus the changed buckets) and the table's partitions
    are pointed at them; then the compaction is recorded. Running it again
    after a failure redoes the same dates and gives the same table.
    """
    after = compacted_upto(spark, sink)
    if upto is not None and upto <= after:
        return
    changes = _read_or_none(spark, sink.changes)
    if changes is None:
        return
    if upto is None:
        upto = changes.agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is None or upto <= after:
            return
    pending = latest_changes(spark, sink, after, upto).persist()
    try:
        # One value per date the pending changes touch: bounded by the days they span.
        days = [r[0] for r in pending.select("dates").distinct().collect()]
        if days:
            stored = spark.table(sink.table).where(F.col("dates").isin(days))
            kept = stored.join(pending.select(*BUCKET_KEY), BUCKET_KEY, "left_anti")
            staging = new_table_name("fact_compaction")
            location = f"{sink.run_dir}/{staging}"
            stage_rows(spark, kept.unionByName(pending), staging, location)
            publish_partitions(spark, sink.table, staging, location, days)
        spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(sink.compactions)
    finally:
        pending.unpersist()


def current_fact(spark: SparkSession, sink: FactSink) -> DataFrame:
    """The fact as of the last written micro-batch: the table, with pending changes applied."""
    base = spark.table(sink.table).select(*FACT_COLUMNS)
    pending = latest_changes(spark, sink, compacted_upto(spark, sink))
    if pending is None:
        return base
    kept = base.join(pending.select(*BUCKET_KEY), BUCKET_KEY, "left_anti")
    return kept.unionByName(pending).select(*FACT_COLUMNS)


def batch_writer(
    spark: SparkSession, job: DataFrame, sink: FactSink, compact_every: int = DEFAULT_COMPACT_EVERY
):
    """The ``foreachBatch`` function: append changes, and compact every ``compact_every`` batches."""

    def write(changed: DataFrame, batch_id: int) -> None:
        write_changes(spark, changed, job, sink, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, sink, batch_id)

    return write


def start_hourly_fact_stream(
    spark: SparkSession,
    landing: str,
    job: DataFrame,
    sink: FactSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    writer=None,
):
    """Start the streaming fact: log files under ``landing`` into the warehouse of ``sink``.

    ``writer`` replaces the default micro-batch writer, e.g. to wrap it.
    """
    use_rocksdb_state(spark)
    create_partitioned_table(spark, sink.table, f"{sink.run_dir}/{sink.table}")
    totals = bucket_totals(counted_event_stream(read_log_stream(spark, landing, max_files_per_trigger)))
    stream = (
        totals.writeStream.outputMode("update")
        .foreachBatch(writer or batch_writer(spark, job, sink, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
    )
    with state_partitions(spark):
        return stream.start()


def _with_clock_fault(stream: DataFrame, skew: str) -> DataFrame:
    """Countable events with ``event_time`` and what, if anything, is wrong with their clock."""
    arrival = uuid_v1_time("create_time")
    fault = F.when(arrival.isNull(), "no arrival time").when(
        F.col("event_time") > arrival + F.expr(f"INTERVAL {skew}"), "ahead of arrival"
    )
    rows = stream.where(F.col("custom_track").isin(*EVENT_TYPES) & F.col("job_id").isNotNull())
    rows = rows.withColumn("event_time", parse_event_time("ts")).where(F.col("event_time").isNotNull())
    return rows.withColumn("clock_fault", fault)


def set_aside_events(stream: DataFrame, skew: str = "5 minutes") -> DataFrame:
    """The events that :func:`watermarked_totals` can't place, with their ``clock_fault``.

    Their time is later than their own arrival (the time inside their version-1
    UUID) by more than ``skew``, or they carry no arrival time to compare with.
    """
    return _with_clock_fault(stream, skew).where(F.col("clock_fault").isNotNull())


def watermarked_totals(stream: DataFrame, allowance: str, skew: str = "5 minutes") -> DataFrame:
    """Bucket totals that drop events arriving after their hour's watermark has passed.

    The watermark trails the latest event time by ``allowance``. Buckets are
    grouped on the one-hour event-time window itself, so Spark drops an
    event whose hour already closed and releases that hour's state; replays
    are dropped against keys seen within the watermark. Events whose time can't
    be trusted are left to :func:`set_aside_events`, so that they can't push the
    watermark ahead and make every honest event look late.
    """
    rows = (
        _with_clock_fault(stream, skew)
        .where(F.col("clock_fault").isNull())
        .withColumn("create_time", packed_key("create_time"))
        .withWatermark("event_time", allowance)
        .dropDuplicatesWithinWatermark(["create_time"])
    )
    events = rows.select(
        "event_time",
        "job_id",
        "custom_track",
        default_bid(F.col("custom_track"), F.col("bid")).alias("bid"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in DEFAULTED_IDS],
    )
    click_bid = F.when(_is(CLICK), F.col("bid"))
    hourly = events.groupBy(
        F.window("event_time", "1 hour").alias("hour_window"),
        "job_id",
        "publisher_id",
        "campaign_id",
        "group_id",
    ).agg(
        F.avg(click_bid).alias("bid_set"),
        F.sum(F.when(_is(CLICK), 1)).alias("clicks"),
        F.sum(click_bid).alias("spend_hour"),
        F.sum(F.when(_is(CONVERSION), 1)).alias("conversions"),
        F.sum(F.when(_is(QUALIFIED), 1)).alias("qualified"),
        F.sum(F.when(_is(UNQUALIFIED), 1)).alias("unqualified"),
        F.max("event_time").alias("updated_at"),
    )
    start = F.col("hour_window.start")
    return hourly.select(
        "job_id",
        F.to_date(start).alias("dates"),
        F.hour(start).alias("hours"),
        "publisher_id",
        "campaign_id",
        "group_id",
        *FUNNEL_METRICS,
        "updated_at",
    )
