"""Plain SQL statements of the incremental loads, for checking them on another engine.

The warehouse after a load is stated directly: the old rows the load does
not own, plus the recomputed rows it does.
"""

from hirefunnel.operators.metrics_sql import HOURLY_FACT_BUCKET_FRESHNESS_SQL, _merged
from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL, EVENT_TIME_SQL

_HISTORY = """
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       disqualified_application, qualified_application, conversion, clicks, bid_set, spend_hour,
       timezone('UTC', updated_at) AS updated_at, sources
FROM fact_history
"""

_FIRST_OWNED_DATE = """
(SELECT CAST(coalesce(max(timezone('UTC', updated_at)), TIMESTAMP '1998-01-01 23:59:59')
             - INTERVAL 1 DAY AS DATE) FROM fact_history)
"""

INCREMENTAL_REFRESH_SQL = f"""
SELECT * FROM ({_HISTORY}) WHERE dates < {_FIRST_OWNED_DATE} OR dates IS NULL
UNION ALL
SELECT * FROM ({HOURLY_FACT_BUCKET_FRESHNESS_SQL}) WHERE dates >= {_FIRST_OWNED_DATE}
"""

REBUILD_DATES_SQL = f"""
SELECT * FROM ({_HISTORY})
WHERE dates < DATE '2026-05-04' OR dates > DATE '2026-05-10' OR dates IS NULL
UNION ALL
SELECT * FROM ({HOURLY_FACT_BUCKET_FRESHNESS_SQL})
WHERE dates BETWEEN DATE '2026-05-04' AND DATE '2026-05-10'
"""

WAREHOUSE_PARTITIONED_SCAN_SQL = _HISTORY

_DELTA_EVENTS = f"""
SELECT *, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours
FROM ({CLEAN_EVENTS_SQL}) WHERE event_time >= TIMESTAMP '2026-05-04 06:00:00'
"""

INCREMENTAL_DELTA_SQL = f"""
SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
       f.unqualified AS disqualified_application, f.qualified AS qualified_application,
       f.conversions AS conversion, f.clicks, f.bid_set, f.spend_hour, f.updated_at,
       'Cassandra' AS sources
FROM ({_merged(_DELTA_EVENTS)}) f LEFT JOIN job j ON j.id = f.job_id
"""

_SOURCE_MARK = """
(SELECT max(CASE WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                 THEN try_cast(replace(ts, 'T', ' ') AS TIMESTAMP) END) FROM tracking)
"""
_TARGET_MARK = """
(SELECT coalesce(max(timezone('UTC', updated_at)), TIMESTAMP '1998-01-01 23:59:59') FROM fact_history)
"""

ETL_CYCLE_SQL = f"""
WITH m AS (SELECT {_SOURCE_MARK} AS source_mark, {_TARGET_MARK} AS target_mark),
d AS (SELECT coalesce(source_mark > target_mark, false) AS has_new_data FROM m)
SELECT m.source_mark, m.target_mark, d.has_new_data,
       CASE WHEN d.has_new_data THEN (SELECT count(*) FROM ({HOURLY_FACT_BUCKET_FRESHNESS_SQL})
                                      WHERE dates >= CAST(m.target_mark - INTERVAL 1 DAY AS DATE))
            ELSE 0 END AS rows_written
FROM m, d
"""


def repaired_sql(fact: str) -> str:
    """The rows of ``fact`` with repeated loads dropped and split hours merged."""
    key = "job_id, dates, hours, publisher_id, campaign_id, group_id"
    return f"""
    SELECT * FROM ({fact}) WHERE dates IS NULL OR hours IS NULL
    UNION ALL
    SELECT job_id, dates, hours, publisher_id, min(company_id), campaign_id, group_id,
           CAST(sum(disqualified_application) AS BIGINT), CAST(sum(qualified_application) AS BIGINT),
           CAST(sum(conversion) AS BIGINT), CAST(sum(clicks) AS BIGINT),
           CASE WHEN count(*) = 1 THEN max(bid_set) WHEN sum(clicks) <> 0 THEN sum(spend_hour) / sum(clicks) END,
           CAST(sum(spend_hour) AS BIGINT), max(updated_at), min(sources)
    FROM (SELECT DISTINCT * FROM ({fact}) WHERE dates IS NOT NULL AND hours IS NOT NULL) GROUP BY {key}
    """


WAREHOUSE_HISTORY_REPAIR_SQL = repaired_sql(_HISTORY)

WAREHOUSE_WITHOUT_BOTS_SQL = f"""
WITH tracking AS (SELECT * FROM main.tracking
                  WHERE create_time NOT IN (SELECT create_time FROM event_visitor WHERE visitor_id IN (1, 2, 3)))
SELECT * FROM ({INCREMENTAL_REFRESH_SQL})
"""

DASHBOARD_DATA_MART_SQL = f"""
WITH w AS (SELECT * FROM ({repaired_sql(INCREMENTAL_REFRESH_SQL)})),
d AS (SELECT job_id, dates, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(spend_hour), 0) AS spend,
             coalesce(sum(conversion), 0) AS conversion, coalesce(sum(qualified_application), 0) AS qualified,
             coalesce(sum(disqualified_application), 0) AS disqualified
      FROM w WHERE dates IS NOT NULL GROUP BY job_id, dates)
SELECT d.job_id, d.dates, j.company_id, j.title, d.clicks, d.spend, d.conversion, d.qualified, d.disqualified,
       sum(d.clicks) OVER t, sum(d.spend) OVER t, sum(d.qualified + d.disqualified) OVER t
FROM d LEFT JOIN job j ON j.id = d.job_id
WINDOW t AS (PARTITION BY d.job_id ORDER BY d.dates)
"""

LOG_BY_EVENT_DATE_SQL = f"SELECT *, CAST({EVENT_TIME_SQL} AS DATE) AS event_date FROM tracking"
