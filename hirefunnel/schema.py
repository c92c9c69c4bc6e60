"""Schemas, keys and constants of the tracking log, the dimensions and the hourly fact."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw event log, one row per logged interaction.
TRACKING_SCHEMA = StructType(
    [
        StructField("create_time", StringType()),
        StructField("bid", IntegerType()),
        StructField("campaign_id", LongType()),
        StructField("custom_track", StringType()),
        StructField("group_id", LongType()),
        StructField("job_id", LongType()),
        StructField("publisher_id", LongType()),
        StructField("ts", StringType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING_SCHEMA.fields]

# The job dimension.
JOB_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("company_id", LongType()),
        StructField("group_id", LongType()),
        StructField("campaign_id", LongType()),
        StructField("title", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

# The publisher dimension; ids may repeat.
PUBLISHER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("status", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

# The visitor behind each logged event that the site could tell one for.
VISITOR_SCHEMA = StructType([StructField("create_time", StringType()), StructField("visitor_id", LongType())])

# The hourly warehouse fact, columns in the order the warehouse stores them.
FACT_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("dates", DateType()),
        StructField("hours", IntegerType()),
        StructField("publisher_id", LongType()),
        StructField("company_id", LongType()),
        StructField("campaign_id", LongType()),
        StructField("group_id", LongType()),
        StructField("disqualified_application", LongType()),
        StructField("qualified_application", LongType()),
        StructField("conversion", LongType()),
        StructField("clicks", LongType()),
        StructField("bid_set", DoubleType()),
        StructField("spend_hour", LongType()),
        StructField("updated_at", TimestampType()),
        StructField("sources", StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_COLUMNS_NO_FRESHNESS = [c for c in FACT_COLUMNS if c != "updated_at"]

# One hourly bucket of the fact.
BUCKET_KEY = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]
# One advertising entity; freshness is tracked per entity.
ENTITY_KEY = ["job_id", "publisher_id", "campaign_id", "group_id"]
# Ids that default to 0 when missing.
DEFAULTED_IDS = ["publisher_id", "campaign_id", "group_id"]

# The four event types the funnel counts, matched exactly as stored.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
EVENT_TYPES = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Lineage label written into every fact row.
SOURCE_LABEL = "Cassandra"
# Warehouse high-water mark used when the warehouse holds no updated_at yet.
EARLY_MARK = "1998-01-01 23:59:59"
