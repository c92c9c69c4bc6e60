"""Session settings the jobs rely on, and the shared folder they write under."""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings these jobs are designed for on a large cluster. Adaptive execution
# sizes shuffles from a high initial partition count and splits skewed join
# partitions; streaming state lives in RocksDB rather than on the heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: the log's times are UTC wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def collected_utc(t: dt.datetime | None) -> dt.datetime | None:
    """A time collected from Spark, which comes in this machine's zone, as the same instant in UTC."""
    return None if t is None else t.astimezone(dt.timezone.utc)


def given_utc(t: dt.datetime | str) -> dt.datetime:
    """A time given by a caller: UTC unless it names a zone."""
    t = dt.datetime.fromisoformat(t) if isinstance(t, str) else t
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must see what a job writes there, so on a cluster the
    setting is required. Only a local-mode session, where the machine is the
    whole cluster, gets its own folder when the setting is absent.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context; its setting is all there is.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        return root.rstrip("/")
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirefunnel-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(name: str) -> str:
    """A unique catalog table name for one run of a job."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
