"""Full batch load of the hourly fact into the warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirefunnel.operators.prepare import counted_events
from hirefunnel.operators.warehouse import hourly_fact
from hirefunnel.schema import FACT_COLUMNS, FACT_COLUMNS_NO_FRESHNESS, FACT_SCHEMA
from hirefunnel.sources.session import new_table_name
from hirefunnel.sources.warehouse import (
    create_partitioned_table,
    partition_dates,
    publish_partitions,
    read_table,
    stage_rows,
)


def fact_schema(freshness: str | None) -> StructType:
    if freshness is None:
        return StructType([f for f in FACT_SCHEMA.fields if f.name != "updated_at"])
    return FACT_SCHEMA


def load_hourly_fact(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    table: str,
    location: str,
    freshness: str | None = "entity",
) -> DataFrame:
    """Compute the hourly fact over the whole log and make it the whole of ``table``.

    The fact is written to a fresh staging location first; then every date
    partition of the table is replaced by the staged ones in two catalog
    statements. Running it again replaces rather than appends, and a failed
    write leaves the table as it was. Returns the table as stored.
    """
    schema = fact_schema(freshness)
    fact = hourly_fact(counted_events(tracking), job, freshness)
    create_partitioned_table(spark, table, location, schema)
    staging = new_table_name("fact_staging")
    # A folder whose name starts with an underscore is skipped by Spark's file listing,
    # so staged files inside the table's folder never show up in a path-based read.
    staging_location = f"{location}/_{staging}"
    stage_rows(spark, fact, staging, staging_location, schema)
    publish_partitions(spark, table, staging, staging_location, partition_dates(spark, table))
    return read_table(spark, table, FACT_COLUMNS if freshness else FACT_COLUMNS_NO_FRESHNESS)
