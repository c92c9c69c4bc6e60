"""Synthetic event logs drawn from the job and publisher dimensions.

Draws are pure functions of (seed, field, row number) through ``xxhash64``,
so the same parameters give the same rows under any partitioning. Weighted
pools need no weights table: a campaign's weight is the number of jobs
carrying it, so drawing a uniform job row among those with a campaign and
taking its campaign is exactly the weighted draw.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirefunnel.functions import format_seconds, v1_uuid_from_micros
from hirefunnel.operators.joins import join_lookup
from hirefunnel.sources.session import shared_root
from hirefunnel.schema import EVENT_TYPES, TRACKING_COLUMNS

# Event-type mix of generated traffic, in the order of EVENT_TYPES.
TYPE_WEIGHTS = (0.7, 0.1, 0.1, 0.1)
DRAW_RESOLUTION = 1 << 30


def distinct_publishers(publishers: DataFrame) -> DataFrame:
    """The distinct publisher ids; repeats and renamed copies give one row."""
    return (
        publishers.select(F.col("id").alias("publisher_id"))
        .where(F.col("publisher_id").isNotNull())
        .distinct()
    )


def value_pools(job: DataFrame, publishers: DataFrame) -> DataFrame:
    """One row per pool and value with its draw weight; NULL values are left out."""
    jobs = job.select(F.col("id").alias("value")).where(F.col("value").isNotNull()).distinct()

    def weighted(col):
        return (
            job.select(F.col(col).alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("weight"))
        )

    pubs = distinct_publishers(publishers).select(F.col("publisher_id").alias("value"))
    one = F.lit(1).cast("bigint")
    return (
        jobs.select(F.lit("job").alias("pool"), "value", one.alias("weight"))
        .unionByName(weighted("campaign_id").select(F.lit("campaign").alias("pool"), "value", "weight"))
        .unionByName(weighted("group_id").select(F.lit("group").alias("pool"), "value", "weight"))
        .unionByName(pubs.select(F.lit("publisher").alias("pool"), "value", one.alias("weight")))
    )


def with_dense_index(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in ``order`` (a unique key) without gathering them in one task.

    Rows are range-sorted, each partition's row count is gathered (one row per
    partition), and each row's index is its partition's offset plus its
    position inside the partition. The sorted rows are checkpointed to the
    session's shared checkpoint folder first: both uses must see the same
    partitions, which adaptive execution would otherwise be free to
    coalesce differently in each.
    """
    shared_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sizes = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ),
    )
    indexed = sorted_rows.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return indexed.withColumn(
        name, F.col("_offset") + F.col("_mono") - F.col("_first")
    ).drop("_part", "_mono", "_offset", "_first")


def _draw(seed: int, field: str, n):
    """A uniform integer in [0, n) for each row, from seed, field and row number."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("i")), n)


def _indexed_pool(values: DataFrame, order: list[str], value: str) -> DataFrame:
    return with_dense_index(values, order).select("idx", F.col(value).alias(value))


def synthetic_events(
    spark: SparkSession,
    job: DataFrame,
    publishers: DataFrame,
    n: int,
    seed: int = 42,
    start: str = "2026-05-04 00:00:00",
    step: int = 1_000_000,
) -> DataFrame:
    """``n`` synthetic log rows in the tracking layout.

    Row ``i`` happens at ``start + i * step`` microseconds; its version-1
    ``create_time`` carries that instant and is unique through its node field.
    Job, campaign, group and publisher are drawn independently; the type is
    click, conversion, qualified or unqualified with weights 70/10/10/10 and
    the bid is 0 or 1.
    """
    jobs = job.select("id").where(F.col("id").isNotNull())
    camp = job.select("id", "campaign_id").where(F.col("campaign_id").isNotNull())
    grp = job.select("id", "group_id").where(F.col("group_id").isNotNull())
    pubs = distinct_publishers(publishers)
    pools = {
        "job_id": _indexed_pool(jobs, ["id"], "id").withColumnRenamed("id", "job_id"),
        "campaign_id": _indexed_pool(camp, ["id"], "campaign_id"),
        "group_id": _indexed_pool(grp, ["id"], "group_id"),
        "publisher_id": _indexed_pool(pubs, ["publisher_id"], "publisher_id"),
    }
    sizes = {k: v.count() for k, v in pools.items()}

    start_micros = F.unix_micros(F.lit(start).cast("timestamp"))
    micros = start_micros + F.col("i") * F.lit(step)
    u = _draw(seed, "type", DRAW_RESOLUTION) / F.lit(float(DRAW_RESOLUTION))
    custom_track = F.lit(EVENT_TYPES[-1])
    edge = sum(TYPE_WEIGHTS[:-1])
    for t, w in reversed(list(zip(EVENT_TYPES[:-1], TYPE_WEIGHTS[:-1]))):
        custom_track = F.when(u < F.lit(edge), F.lit(t)).otherwise(custom_track)
        edge -= w
    rows = spark.range(n).withColumnRenamed("id", "i").select(
        "i",
        v1_uuid_from_micros(micros, F.xxhash64(F.lit(seed)), F.col("i")).alias("create_time"),
        _draw(seed, "bid", 2).cast("int").alias("bid"),
        custom_track.alias("custom_track"),
        format_seconds(F.timestamp_micros(micros)).alias("ts"),
        *[
            (_draw(seed, field, sizes[field]) if sizes[field] else F.lit(None).cast("bigint")).alias(
                f"{field}_idx"
            )
            for field in pools
        ],
    )
    for field, pool in pools.items():
        rows = join_lookup(
            rows, pool.withColumnRenamed("idx", f"{field}_idx"), f"{field}_idx", "left"
        )
    return rows.select(*TRACKING_COLUMNS)
