"""Plain SQL statements of the funnel metrics and the hourly fact, for checking them on another engine.

The statements follow the straightforward shape: one aggregate per event
type, joined on the bucket key with full outer joins, then the entity
freshness and the company lookup joined on. The Spark operators compute the
same rows with one fused aggregate.
"""

from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL, EVENT_TIME_SQL

KEY = "job_id, dates, hours, publisher_id, campaign_id, group_id"
ENTITY = "job_id, publisher_id, campaign_id, group_id"


def _typed_events_sql(types: str) -> str:
    """Events of the given types, once per create_time, parsable ts, every missing id 0."""
    return f"""
    SELECT CAST(coalesce(job_id, 0) AS BIGINT) AS job_id, event_time,
           CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
           coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id, coalesce(bid, 0) AS bid, custom_track
    FROM (SELECT DISTINCT ON (create_time) *, {EVENT_TIME_SQL} AS event_time FROM tracking
          WHERE custom_track IN ({types}))
    WHERE event_time IS NOT NULL
    """


CLICK_METRICS_SQL = f"""
SELECT {KEY}, avg(bid) AS bid_set, count(*) AS clicks, CAST(sum(bid) AS BIGINT) AS spend_hour
FROM ({_typed_events_sql("'click'")}) GROUP BY ALL
"""

CONVERSION_COUNTS_SQL = f"""
SELECT {KEY}, count(*) AS conversions FROM ({_typed_events_sql("'conversion'")}) GROUP BY ALL
"""

QUALIFIED_COUNTS_SQL = f"""
SELECT {KEY}, count(*) AS qualified FROM ({_typed_events_sql("'qualified'")}) GROUP BY ALL
"""

UNQUALIFIED_COUNTS_SQL = f"""
SELECT {KEY}, count(*) AS unqualified FROM ({_typed_events_sql("'unqualified'")}) GROUP BY ALL
"""

ENTITY_UPDATED_AT_SQL = f"""
SELECT {ENTITY}, max(event_time) AS updated_at
FROM ({_typed_events_sql("'unqualified'")}) GROUP BY ALL
"""


def _merged(source: str) -> str:
    """Per-type aggregates over ``source`` (rows with bucket columns) joined on the bucket key."""
    return f"""
    WITH src AS ({source}),
    c AS (SELECT {KEY}, avg(bid) AS bid_set, count(*) AS clicks, CAST(sum(bid) AS BIGINT) AS spend_hour
          FROM src WHERE custom_track = 'click' GROUP BY ALL),
    v AS (SELECT {KEY}, count(*) AS conversions FROM src WHERE custom_track = 'conversion' GROUP BY ALL),
    q AS (SELECT {KEY}, count(*) AS qualified FROM src WHERE custom_track = 'qualified' GROUP BY ALL),
    u AS (SELECT {KEY}, count(*) AS unqualified FROM src WHERE custom_track = 'unqualified' GROUP BY ALL),
    upd AS (SELECT {ENTITY}, max(event_time) AS updated_at FROM src
            WHERE custom_track = 'unqualified' GROUP BY ALL),
    last_in_bucket AS (SELECT {KEY}, max(event_time) AS bucket_updated_at FROM src GROUP BY ALL),
    m AS (SELECT * FROM c FULL JOIN v USING ({KEY}) FULL JOIN q USING ({KEY}) FULL JOIN u USING ({KEY}))
    SELECT m.*, upd.updated_at, last_in_bucket.bucket_updated_at
    FROM m LEFT JOIN upd USING ({ENTITY}) LEFT JOIN last_in_bucket USING ({KEY})
    """


_ALL_TYPES = "'click', 'conversion', 'qualified', 'unqualified'"

MERGE_METRICS_SQL = f"""
SELECT {KEY}, bid_set, clicks, spend_hour, conversions, qualified, unqualified
FROM ({_merged(_typed_events_sql(_ALL_TYPES))})
"""

ATTACH_FRESHNESS_SQL = f"""
SELECT {KEY}, bid_set, clicks, spend_hour, conversions, qualified, unqualified, updated_at
FROM ({_merged(_typed_events_sql(_ALL_TYPES))})
"""

_CLEAN_BUCKETS = f"""
SELECT *, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours
FROM ({CLEAN_EVENTS_SQL})
"""

HOURLY_FUNNEL_SQL = f"""
SELECT {KEY}, bid_set, clicks, spend_hour, conversions, qualified, unqualified, updated_at
FROM ({_merged(_CLEAN_BUCKETS)})
"""

ATTACH_COMPANY_SQL = f"""
SELECT f.*, j.company_id FROM ({HOURLY_FUNNEL_SQL}) f LEFT JOIN job j ON j.id = f.job_id
"""


def _fact(freshness_column: str | None) -> str:
    freshness = f", {freshness_column} AS updated_at" if freshness_column else ""
    return f"""
    SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
           f.unqualified AS disqualified_application, f.qualified AS qualified_application,
           f.conversions AS conversion, f.clicks, f.bid_set, f.spend_hour{freshness},
           'Cassandra' AS sources
    FROM ({_merged(_CLEAN_BUCKETS)}) f LEFT JOIN job j ON j.id = f.job_id
    """


HOURLY_FACT_BATCH_SQL = _fact("f.updated_at")
HOURLY_FACT_NO_FRESHNESS_SQL = _fact(None)
HOURLY_FACT_BUCKET_FRESHNESS_SQL = _fact("f.bucket_updated_at")

JOB_DIMENSION_SCAN_SQL = "SELECT id AS job_id, company_id, group_id, campaign_id FROM job"
