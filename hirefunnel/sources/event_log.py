"""The event log stored by event date, so that a load reads only the dates it needs.

Every delivery of log rows lies in partitions of its own below each event date.
Writing one again therefore replaces it instead of adding to the log, also after
a stop half way. A delivery counts once its name stands in the table of
deliveries, which is written last; readers skip all others.

Rows keep their text times. ``event_date`` is the date of the time as the funnel
parses it, NULL for rows without one, so late and future-dated events lie where a
load of their date looks for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hirefunnel.functions import parse_event_time
from hirefunnel.schema import TRACKING_COLUMNS, TRACKING_SCHEMA
from hirefunnel.sources.warehouse import _ddl, insert_rows

EVENT_DATE = "event_date"
DELIVERY = "delivery"
EVENT_LOG_SCHEMA = StructType([*TRACKING_SCHEMA.fields, StructField(EVENT_DATE, DateType()), StructField(DELIVERY, StringType())])


def deliveries_table(table: str) -> str:
    return f"{table}_deliveries"


def create_event_log(spark: SparkSession, table: str, location: str) -> None:
    """An empty log at ``location``, and the table of its deliveries."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(EVENT_LOG_SCHEMA)}) USING parquet"
        f" PARTITIONED BY ({EVENT_DATE}, {DELIVERY}) LOCATION '{location}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {deliveries_table(table)} ({DELIVERY} string) USING parquet LOCATION '{location}_deliveries'"
    )


def deliveries(spark: SparkSession, table: str) -> list[str]:
    """Names of the deliveries that are complete."""
    return [r[0] for r in spark.table(deliveries_table(table)).distinct().collect()]


def add_delivery(spark: SparkSession, table: str, rows: DataFrame, name: str) -> bool:
    """Add ``rows`` to the log under ``name``; False if that delivery is there already.

    Rows are dealt out by event date; a busy date is split into several files,
    so that many tasks can write and read it.
    """
    if name in deliveries(spark, table):
        return False
    dated = rows.select(*TRACKING_COLUMNS, F.to_date(parse_event_time("ts")).alias(EVENT_DATE), F.lit(name).alias(DELIVERY))
    insert_rows(dated, table, overwrite=True, mode="dynamic", partition_column=EVENT_DATE)
    spark.createDataFrame([(name,)], f"{DELIVERY} string").coalesce(1).write.insertInto(deliveries_table(table))
    return True


def read_event_log(spark: SparkSession, table: str) -> DataFrame:
    """All rows of complete deliveries, with their ``event_date``."""
    return spark.table(table).where(F.col(DELIVERY).isin(deliveries(spark, table))).select(*TRACKING_COLUMNS, EVENT_DATE)


def on_dates(log: DataFrame, first=None, last=None, only: list | None = None) -> DataFrame:
    """Rows that may hold events of the given dates: only those partitions if the log is stored by event date."""
    if EVENT_DATE not in log.columns:
        return log
    day = F.col(EVENT_DATE)
    if first is not None:
        log = log.where(day >= F.lit(first).cast("date"))
    if last is not None:
        log = log.where(day <= F.lit(last).cast("date"))
    return log if only is None else log.where(day.isin(list(only)))
