"""The warehouse: the hourly fact as a date-partitioned Parquet catalog table.

Loads never append to a date. A full load overwrites the table; an
incremental load writes its rows to a durable staging table first, then
replaces exactly the dates it owns: dates with new rows by dynamic partition
overwrite, and dates left without rows by dropping their partitions from the
catalog. If the publish step fails, the warehouse still holds its old dates.

Tables are external (they have a ``LOCATION``), so dropping a partition
removes it from the table without deleting any file.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirefunnel.schema import FACT_COLUMNS, FACT_SCHEMA

PARTITION_COLUMN = "dates"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType = FACT_SCHEMA,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Create a Parquet table partitioned by ``partition_column`` at ``location`` if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet"
        f" PARTITIONED BY ({partition_column}) LOCATION '{location}'"
    )


def read_table(spark: SparkSession, table: str, columns=FACT_COLUMNS) -> DataFrame:
    """The table's rows, columns in the given order."""
    return spark.table(table).select(*columns)


def insert_rows(
    df: DataFrame,
    table: str,
    overwrite: bool,
    mode: str = "static",
    partition_column: str | None = PARTITION_COLUMN,
) -> None:
    """Insert ``df`` into ``table`` by column name; ``mode`` is the partition overwrite mode."""
    spark = df.sparkSession
    order = spark.table(table).columns
    out = df.select(*order)
    if partition_column is not None:
        # Rebalance on the partition column: adaptive execution splits a big
        # partition into several files and merges small ones, so no single
        # task writes a hot date.
        out = out.hint("rebalance", partition_column)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        out.write.insertInto(table, overwrite=overwrite)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace the whole table with ``df``; a rerun replaces rather than appends."""
    insert_rows(df, table, overwrite=True, mode="static")


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to the table."""
    insert_rows(df, table, overwrite=False, mode="static")


NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # the partition of rows whose date is NULL


def partition_dates(spark: SparkSession, table: str, undated: bool = False) -> list:
    """The table's date partitions, from catalog metadata (one entry per date).

    With ``undated``, the partition of rows without a date counts as None.
    """
    values = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    found = [None if v == NO_DATE else dt.date.fromisoformat(v) for v in values]
    return found if undated else [d for d in found if d is not None]


def _spec(d: dt.date | None, column: str = PARTITION_COLUMN) -> str:
    return f"PARTITION ({column} = " + ("NULL)" if d is None else f"DATE'{d}')")


def partition_location(spark: SparkSession, table: str, d: dt.date | None, column: str = PARTITION_COLUMN) -> str:
    """Where the files of one date partition lie."""
    # The description is a few lines from the catalog; filtering it in Spark would run jobs for every date.
    lines = spark.sql(f"DESCRIBE EXTENDED {table} {_spec(d, column)}").collect()
    return next(r["data_type"] for r in lines if r["col_name"] == "Location")


def publish_partitions(
    spark: SparkSession, table: str, staging: str, staging_location: str, owned: list, column: str = PARTITION_COLUMN
) -> None:
    """Make the staged dates the table's, and drop the ``owned`` dates the staging lacks.

    Publishing copies no data: the table's partitions for the staged dates are
    pointed at the staged files, each in one catalog statement, so a date always
    has its old rows or its new ones. Dates left without rows go last. If a
    statement fails, the dates moved so far are pointed back to their old files,
    which are left where they are. Another partition ``column`` than the
    warehouse's may hold rows without a date; they are published like a date.
    """
    undated = column != PARTITION_COLUMN
    staged = sorted(set(partition_dates(spark, staging, undated)), key=str)
    present = set(partition_dates(spark, table, undated))
    new = [d for d in staged if d not in present]
    emptied = sorted((set(owned) & present) - set(staged), key=str)
    place = lambda d: f"{staging_location}/{column}={NO_DATE if d is None else d}"
    moved = []
    try:
        for d in staged:
            if d in present:
                before = partition_location(spark, table, d, column)
                spark.sql(f"ALTER TABLE {table} {_spec(d, column)} SET LOCATION '{place(d)}'")
                moved.append((d, before))
        if new:
            adds = " ".join(f"{_spec(d, column)} LOCATION '{place(d)}'" for d in new)
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {adds}")
        if emptied:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(_spec(d, column) for d in emptied))
    except Exception:
        for d, before in moved:
            spark.sql(f"ALTER TABLE {table} {_spec(d, column)} SET LOCATION '{before}'")
        if new:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(_spec(d, column) for d in new))
        spark.catalog.refreshTable(table)
        raise
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    spark.catalog.refreshTable(table)


def replace_dates(
    spark: SparkSession,
    table: str,
    staging: str,
    staging_location: str,
    first: dt.date,
    last: dt.date | None = None,
) -> None:
    """Publish a staged load: the table's dates in ``[first, last]`` become the staged rows.

    ``staging`` is a partitioned table at ``staging_location`` holding only
    rows inside the range. Table dates in the range that the staging lacks
    are dropped; dates outside the range are never touched.
    """
    owned = [
        d
        for d in partition_dates(spark, table)
        if d >= first and (last is None or d <= last)
    ]
    publish_partitions(spark, table, staging, staging_location, owned)


def stage_rows(
    spark: SparkSession,
    rows: DataFrame,
    staging: str,
    location: str,
    schema: StructType = FACT_SCHEMA,
    dealt: bool = False,
) -> None:
    """Write ``rows`` durably to a fresh partitioned staging table; ``dealt`` rows lie together by date already."""
    create_partitioned_table(spark, staging, location, schema)
    insert_rows(rows, staging, overwrite=True, partition_column=None if dealt else PARTITION_COLUMN)


def in_date_range(rows: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    cond = F.col(PARTITION_COLUMN) >= F.lit(first)
    if last is not None:
        cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(last))
    return rows.where(cond)


MARK_SCHEMA = (
    "name string, cycle string, mark timestamp, owned_from date, log_rows bigint,"
    " stored_at timestamp"
)
# Per-date fingerprint of the log as a load last saw it: rows and a digest of their contents.
FINGERPRINT_SCHEMA = "name string, cycle string, dates date, rows bigint, digest bigint"


def fingerprint_table(mark_table: str) -> str:
    return f"{mark_table}_dates"


def create_mark_table(spark: SparkSession, table: str, location: str) -> None:
    """Small tables of load marks, kept apart from the fact.

    Each mark row records, for the load ``name`` and one committed cycle:
    the log's high-water mark it loaded up to, the first date the load owns
    and the log's row count. The fingerprint table beside it records the
    log's per-date fingerprints at that cycle.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({MARK_SCHEMA}) USING parquet LOCATION '{location}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {fingerprint_table(table)} ({FINGERPRINT_SCHEMA})"
        f" USING parquet LOCATION '{location}_dates'"
    )


def store_mark(
    spark: SparkSession,
    table: str,
    name: str,
    mark,
    owned_from=None,
    log_rows=None,
    fingerprints=None,
) -> None:
    """Record a load's mark, and optionally its per-date fingerprints, after its write succeeded.

    ``fingerprints`` is a list of ``(date, rows, digest)``. The fingerprints
    are written first and the mark row last: a cycle counts as committed only
    once its mark row exists.
    """
    import uuid

    cycle = uuid.uuid4().hex
    if fingerprints:
        fp = spark.createDataFrame(
            [(name, cycle, d, n, h) for d, n, h in fingerprints], FINGERPRINT_SCHEMA
        )
        fp.write.insertInto(fingerprint_table(table))
    row = spark.createDataFrame(
        [(name, cycle, mark, owned_from, log_rows)],
        "name string, cycle string, mark timestamp, owned_from date, log_rows bigint",
    ).withColumn("stored_at", F.current_timestamp())
    row.select(*spark.table(table).columns).write.insertInto(table)


def stored_mark(spark: SparkSession, table: str, name: str):
    """The latest committed mark row (``cycle``, ``mark``, ``owned_from``, ``log_rows``), or None."""
    rows = (
        spark.table(table)
        .where(F.col("name") == name)
        .orderBy(F.col("stored_at").desc(), F.col("mark").desc())
        .select("cycle", "mark", "owned_from", "log_rows")
        .take(1)
    )
    return rows[0] if rows else None


def stored_fingerprints(spark: SparkSession, table: str, name: str, cycle: str) -> dict:
    """The per-date fingerprints a committed cycle stored: ``{date: (rows, digest)}``."""
    rows = (
        spark.table(fingerprint_table(table))
        .where((F.col("name") == name) & (F.col("cycle") == cycle))
        .collect()
    )
    return {r["dates"]: (r["rows"], r["digest"]) for r in rows}
