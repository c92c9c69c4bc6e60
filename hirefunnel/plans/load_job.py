"""A load that keeps one named warehouse table up to date over separate runs.

Everything a later run needs lies at the table's location: the rows of each date
in the folder of the run that last rebuilt it, and the state of every finished
run, one small file each. A run compares the log with that state date by date and
rebuilds the dates whose events changed, whatever their time: late ones, ones
dated a year ahead, or the older half of the log arriving second. Its state is
written last and in one piece, so a stopped run leaves the table as it was.

The table's name is registered in the session's catalog on every run; the catalog
need not outlast it. The name is a view in the warehouse's column order over a
table partitioned by date, so filters on ``dates`` still skip files.

Dates that the log no longer holds stay as they are. Companies are looked up when
a date is built.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.plans.incremental import log_fingerprint, refresh_rows
from hirefunnel.schema import FACT_COLUMNS, FACT_SCHEMA
from hirefunnel.sources.warehouse import PARTITION_COLUMN, create_partitioned_table

# One row per date and run: where its rows lie (NULL if it has none), and the log's rows behind them.
STATE_SCHEMA = "run bigint, dates date, folder string, log_rows bigint, digest bigint"


def stored_state(spark: SparkSession, location: str) -> dict:
    """What the latest finished run left for each date; empty before the first."""
    try:
        runs = spark.read.schema(STATE_SCHEMA).parquet(f"{location}/runs")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = runs.agg(F.max("run")).first()[0]
    return {r["dates"]: r for r in runs.where(F.col("run") == latest).collect()}


def register_table(spark: SparkSession, table: str, location: str, state: dict) -> None:
    """Make ``table`` name the rows of ``state`` in this session's catalog. No file is touched."""
    by_date = f"{table}_by_date"
    if spark.catalog.tableExists(by_date):
        found = spark.sql(f"DESCRIBE EXTENDED {by_date}").where("col_name = 'Location'").first()["data_type"]
        if found.split(":")[-1].lstrip("/") != f"{location}/data".split(":")[-1].lstrip("/"):
            raise ValueError(f"{by_date} is another table, at {found}")
        spark.sql(f"DROP TABLE {by_date}")  # external: this forgets its partitions, not its files
    create_partitioned_table(spark, by_date, f"{location}/data")
    places = [f"PARTITION ({PARTITION_COLUMN} = DATE'{d}') LOCATION '{r['folder']}/{PARTITION_COLUMN}={d}'" for d, r in state.items() if r["folder"]]
    if places:
        spark.sql(f"ALTER TABLE {by_date} ADD {' '.join(places)}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(FACT_COLUMNS)} FROM {by_date}")


def load_table(spark: SparkSession, log: DataFrame, job: DataFrame, table: str, location: str) -> int:
    """Bring the warehouse table ``table`` at ``location`` up to date with the log; return the dates rebuilt.

    The first run creates it. Times must be read as UTC (see ``use_utc``).
    """
    location = location.rstrip("/")
    state = stored_state(spark, location)
    # One row per event date, however large the log.
    now = {r["dates"]: (r["rows"], r["digest"]) for r in log_fingerprint(log).drop("latest").collect() if r["dates"] is not None}
    changed = sorted(d for d, found in now.items() if d not in state or (state[d]["log_rows"], state[d]["digest"]) != found)
    if changed:
        folder = f"{location}/data/{uuid.uuid4().hex}"
        rows = refresh_rows(log, job, changed[0], changed[-1], changed, {d: now[d][0] for d in changed})
        rows.write.partitionBy(PARTITION_COLUMN).parquet(folder)
        built = {r[0] for r in spark.read.schema(FACT_SCHEMA).parquet(folder).select(PARTITION_COLUMN).distinct().collect()}
        run = 1 + max((r["run"] for r in state.values()), default=0)
        kept = [(run, d, r["folder"], r["log_rows"], r["digest"]) for d, r in state.items() if d not in changed]
        new = [(run, d, folder if d in built else None, *now[d]) for d in changed]
        spark.createDataFrame(kept + new, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/runs")
        state = stored_state(spark, location)
    register_table(spark, table, location, state)
    return len(changed)
