"""The dashboard's data mart: each job's daily figures and running totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hirefunnel.operators.joins import join_lookup

DAILY = {
    "clicks": "clicks",
    "spend": "spend_hour",
    "conversion": "conversion",
    "qualified_application": "qualified_application",
    "disqualified_application": "disqualified_application",
}
TOTALS = {
    "clicks_to_date": "clicks",
    "spend_to_date": "spend",
    "applications_to_date": "qualified_application + disqualified_application",
}
MART_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("dates", DateType()),
        StructField("company_id", LongType()),
        StructField("title", StringType()),
        *[StructField(c, LongType()) for c in (*DAILY, *TOTALS)],
    ]
)
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]


def mart_rows(fact: DataFrame, job: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per job and date of the warehouse rows ``fact``.

    ``earlier`` holds the mart's rows before those dates; each job's running
    totals go on from its latest there. A job's window holds one row per date.
    """
    daily = fact.where("dates IS NOT NULL").groupBy("job_id", "dates").agg(
        *[F.coalesce(F.sum(stored), F.lit(0)).cast("bigint").alias(name) for name, stored in DAILY.items()]
    )
    so_far = Window.partitionBy("job_id").orderBy("dates")
    totals = daily.withColumns({name: F.sum(F.expr(value)).over(so_far) for name, value in TOTALS.items()})
    if earlier is not None:
        latest = earlier.groupBy("job_id").agg(F.max_by(F.struct(*TOTALS), "dates").alias("before"))
        totals = join_lookup(totals, latest, "job_id").withColumns(
            {name: F.col(name) + F.coalesce(F.col(f"before.{name}"), F.lit(0)) for name in TOTALS}
        )
    names = job.select(F.col("id").alias("job_id"), "company_id", "title")
    return totals.join(names, "job_id", "left").select(*MART_COLUMNS)
