"""Shared pieces of the text operators: batch sizes, durable intermediates and sampled hashes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hirefunnel.sources.session import new_run_dir, shared_root

# Documents handed to Python at once. Texts can be megabytes long, so Spark's
# default of 10,000 rows a batch could exceed a worker's memory.
TEXT_BATCH_ROWS = 500
PARTITION_ROWS = 500_000  # of a few narrow columns: tens of megabytes
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_text_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for long texts; a smaller setting stays."""
    now = int(spark.conf.get(BATCH_SETTING, "10000"))
    if now <= 0 or now > TEXT_BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(TEXT_BATCH_ROWS))


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor can't take it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Unlike a checkpoint, whose size estimate is multiplied by every join behind
    it, a file has a known size. Iterations over small tables need that: Spark
    shuffles even single partitions once it takes them for large.
    """
    folder = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def compact(df: DataFrame) -> DataFrame:
    """A stored copy in as many partitions as its rows need.

    For the narrow tables that iterations pass on: in one partition they join and
    group without a shuffle, and they don't leave hundreds of tiny files a step.
    """
    kept = stored(df)
    return kept.coalesce(kept.count() // PARTITION_ROWS + 1)


def map_batches(df: DataFrame, start: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Apply a Python function to each Arrow batch, as columns of Python values by name.

    ``start`` runs once per task and returns the function, so that a task's
    tables and caches are built once and end with it. The function gets
    {column: list} and returns {column: values} for ``schema``.
    """
    use_text_batches(df.sparkSession)
    fields = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_batch = start()
        for batch in batches:
            columns = per_batch(batch.to_pydict())
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def crc_remainder(id_column: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a split that never changes. Null for a null id."""
    return F.crc32(id_column.cast("string")) % modulus
