"""Declared-schema readers for the log, the dimensions and the warehouse table.

The log is read with an explicit ``StructType``; a stored column of another
type is an error before any task runs, rather than a silent cast or a failure
deep inside a scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirefunnel.schema import FACT_SCHEMA, JOB_SCHEMA, PUBLISHER_SCHEMA, TRACKING_SCHEMA, VISITOR_SCHEMA


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than the declared schema."""


def check_schema(found: StructType, declared: StructType, where: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Read ``path`` with a declared schema, failing on a missing or mistyped column.

    For self-describing formats the stored schema (file footers only) is
    checked first; the scan itself then uses the declared schema, so Spark
    never infers types at read time.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt in ("parquet", "orc"):
        check_schema(reader.load(path).schema, schema, path)
    return reader.schema(schema).load(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log, read with its declared schema."""
    return read_declared(spark, table_path(data_dir, "tracking"), TRACKING_SCHEMA)


def read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job dimension."""
    return read_declared(spark, table_path(data_dir, "job"), JOB_SCHEMA)


def read_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher dimension."""
    return read_declared(spark, table_path(data_dir, "master_publisher"), PUBLISHER_SCHEMA)


def read_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitors behind logged events."""
    return read_declared(spark, table_path(data_dir, "event_visitor"), VISITOR_SCHEMA)


def read_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact as an earlier loader left it."""
    return read_declared(spark, table_path(data_dir, "fact_history"), FACT_SCHEMA)


def write_rows(df: DataFrame, fmt: str = "parquet", mode: str = "append", path: str | None = None, **options) -> None:
    """Write rows through any Spark data source by name: a file format, or a connector such
    as ``org.apache.spark.sql.cassandra`` with ``keyspace``/``table`` options.

    File sinks do not upsert; use :func:`hirefunnel.sources.log_store.upsert_log` when rows
    must be keyed.
    """
    writer = df.write.format(fmt).mode(mode).options(**options)
    if path is None:
        writer.save()
    else:
        writer.save(path)
