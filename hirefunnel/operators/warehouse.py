"""The warehouse fact: company enrichment and the stored column layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.operators.joins import BROADCAST_MAX_ROWS, join_lookup
from hirefunnel.operators.metrics import hourly_funnel
from hirefunnel.schema import FACT_COLUMNS, FACT_COLUMNS_NO_FRESHNESS, SOURCE_LABEL

# Internal funnel names and the warehouse's names for them.
WAREHOUSE_NAMES = {
    "unqualified": "disqualified_application",
    "qualified": "qualified_application",
    "conversions": "conversion",
}


def job_lookup(job: DataFrame) -> DataFrame:
    """The job dimension's funnel columns, with ``id`` renamed ``job_id``."""
    return job.select(F.col("id").alias("job_id"), "company_id", "group_id", "campaign_id")


def attach_company(
    rows: DataFrame, job: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add the hiring company of each row's job; rows with an unknown job keep a NULL company.

    Only ``company_id`` is taken from the dimension: campaign and group stay
    the event's own. Job ids are unique, so no row is multiplied.
    """
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    return join_lookup(rows, companies, "job_id", "left", max_broadcast_rows)


def to_warehouse_layout(
    funnel: DataFrame, source: str = SOURCE_LABEL, freshness: bool = True
) -> DataFrame:
    """Rename to the warehouse's names, add the lineage label, order the columns."""
    out = funnel
    for internal, stored in WAREHOUSE_NAMES.items():
        out = out.withColumnRenamed(internal, stored)
    out = out.withColumn("sources", F.lit(source))
    return out.select(*(FACT_COLUMNS if freshness else FACT_COLUMNS_NO_FRESHNESS))


def hourly_fact(
    events: DataFrame,
    job: DataFrame,
    freshness: str | None = "entity",
    source: str = SOURCE_LABEL,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The hourly warehouse fact over counted events.

    Aggregation runs before the company join, so the join sees one row per
    bucket rather than one per event.
    """
    funnel = hourly_funnel(events, freshness)
    enriched = attach_company(funnel, job, max_broadcast_rows)
    return to_warehouse_layout(enriched, source, freshness is not None)
