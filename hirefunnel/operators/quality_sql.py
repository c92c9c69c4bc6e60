"""Plain SQL statements of the data-quality reports, for checking them on another engine."""

from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL, EVENT_TIME_SQL

_V1 = r"regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')"
# Unix microseconds inside a version-1 UUID: hex of time_hi, time_mid, time_low.
_UUID_MICROS = (
    "((('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))"
    "::BIGINT - 122192928000000000) // 10)"
)

LATE_EVENT_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(make_timestamp({_UUID_MICROS}) AS DATE) AS arrival_date,
         ({_UUID_MICROS} // 1000000) - CAST(floor(epoch_us({EVENT_TIME_SQL}) / 1000000) AS BIGINT) AS lag
  FROM (SELECT DISTINCT ON (create_time) * FROM tracking)
  WHERE {_V1} AND {EVENT_TIME_SQL} IS NOT NULL)
SELECT arrival_date, count(*) AS events, count(*) FILTER (WHERE lag >= 1) AS late_events,
       count(*) FILTER (WHERE lag > 3600) AS late_over_hour,
       count(*) FILTER (WHERE lag > 86400) AS late_over_day,
       count(*) FILTER (WHERE lag < 0) AS early_events, greatest(max(lag), 0) AS max_lag_seconds
FROM r GROUP BY arrival_date
"""

ORPHAN_JOB_EVENTS_SQL = f"""
SELECT job_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min({EVENT_TIME_SQL}) AS first_ts, max({EVENT_TIME_SQL}) AS last_ts
FROM (SELECT DISTINCT ON (create_time) * FROM tracking)
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
"""

UNKNOWN_PUBLISHER_EVENTS_SQL = """
SELECT publisher_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend
FROM (SELECT DISTINCT ON (create_time) * FROM tracking)
WHERE publisher_id IS NOT NULL
  AND (publisher_id = 0 OR publisher_id NOT IN (SELECT id FROM master_publisher WHERE id IS NOT NULL))
GROUP BY publisher_id
"""

EVENT_TYPE_MIX_SQL = f"""
WITH c AS (
  SELECT CAST({EVENT_TIME_SQL} AS DATE) AS dates, custom_track, count(*) AS events
  FROM (SELECT DISTINCT ON (create_time) * FROM tracking)
  WHERE {EVENT_TIME_SQL} IS NOT NULL GROUP BY ALL)
SELECT dates, custom_track, events, events / sum(events) OVER (PARTITION BY dates) AS share FROM c
"""

CLICK_SPIKE_DETECTION_SQL = f"""
WITH h AS (
  SELECT publisher_id, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
         count(*) AS clicks
  FROM ({CLEAN_EVENTS_SQL}) WHERE custom_track = 'click' GROUP BY ALL),
s AS (SELECT *, avg(clicks) OVER (PARTITION BY publisher_id) AS mean_clicks,
             stddev_pop(clicks) OVER (PARTITION BY publisher_id) AS stddev_clicks FROM h)
SELECT * FROM s WHERE clicks > mean_clicks + 3 * stddev_clicks
"""

PUBLISHER_HOURLY_BOT_BURSTS_SQL = f"""
WITH p AS (
  SELECT publisher_id, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
         campaign_id, job_id, count(*) AS pair_clicks
  FROM ({CLEAN_EVENTS_SQL}) WHERE custom_track = 'click' GROUP BY ALL),
h AS (SELECT *, CAST(sum(pair_clicks) OVER w AS BIGINT) AS hour_clicks,
             row_number() OVER (PARTITION BY publisher_id, dates, hours ORDER BY pair_clicks DESC, campaign_id, job_id) AS place
      FROM p WINDOW w AS (PARTITION BY publisher_id, dates, hours))
SELECT * EXCLUDE (place) FROM (
  SELECT *, avg(pair_clicks) OVER (PARTITION BY publisher_id) AS mean_peak FROM h WHERE place = 1)
WHERE pair_clicks > 5 * mean_peak
"""

FACT_DUPLICATE_BUCKETS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM fact_history GROUP BY ALL)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions
FROM v GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
HAVING sum(copies) > 1
"""

FACT_RECONCILIATION_SQL = f"""
WITH wh AS (
  SELECT dates, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS wh_clicks,
         CAST(coalesce(sum(conversion), 0) AS BIGINT) AS wh_conversions,
         CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS wh_qualified,
         CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS wh_unqualified
  FROM fact_history GROUP BY dates),
lg AS (
  SELECT CAST(event_time AS DATE) AS dates,
         count(*) FILTER (WHERE custom_track = 'click') AS log_clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS log_conversions,
         count(*) FILTER (WHERE custom_track = 'qualified') AS log_qualified,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS log_unqualified
  FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1),
j AS (
  SELECT coalesce(wh.dates, lg.dates) AS dates,
         coalesce(wh_clicks, 0) AS wh_clicks, coalesce(log_clicks, 0) AS log_clicks,
         coalesce(wh_conversions, 0) AS wh_conversions, coalesce(log_conversions, 0) AS log_conversions,
         coalesce(wh_qualified, 0) AS wh_qualified, coalesce(log_qualified, 0) AS log_qualified,
         coalesce(wh_unqualified, 0) AS wh_unqualified, coalesce(log_unqualified, 0) AS log_unqualified
  FROM wh FULL JOIN lg ON wh.dates = lg.dates)
SELECT *, (wh_clicks = log_clicks AND wh_conversions = log_conversions
           AND wh_qualified = log_qualified AND wh_unqualified = log_unqualified) AS matches
FROM j
"""
