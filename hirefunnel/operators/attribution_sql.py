"""Plain SQL statements of click attribution, for checking it on another engine.

They pair every application with all earlier clicks of its visitor on the job,
which is simple and slow; the Spark operators carry the last click forward.
"""

from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL

_LINKED = f"""
WITH e AS (SELECT c.*, v.visitor_id FROM ({CLEAN_EVENTS_SQL}) c LEFT JOIN event_visitor v USING (create_time)),
app AS (SELECT * FROM e WHERE custom_track IN ('qualified', 'unqualified')),
pair AS (SELECT a.create_time, c.event_time AS click_time, c.publisher_id AS click_publisher,
                row_number() OVER (PARTITION BY a.create_time ORDER BY c.event_time DESC, c.publisher_id) AS place
         FROM app a JOIN e c ON c.custom_track = 'click' AND c.visitor_id = a.visitor_id
                            AND c.job_id = a.job_id AND c.event_time <= a.event_time),
linked AS (SELECT a.*, p.click_time, p.click_publisher
           FROM app a LEFT JOIN (SELECT * FROM pair WHERE place = 1) p USING (create_time))
"""

LAST_CLICK_ATTRIBUTION_SQL = f"""
{_LINKED}
SELECT publisher_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS BIGINT) AS spend,
       CAST(sum(applications) AS BIGINT) AS applications, CAST(sum(qualified) AS BIGINT) AS qualified,
       CASE WHEN sum(applications) > 0 THEN sum(spend) / sum(applications) END AS cost_per_application
FROM (SELECT publisher_id, 1 AS clicks, bid AS spend, 0 AS applications, 0 AS qualified FROM e WHERE custom_track = 'click'
      UNION ALL
      SELECT coalesce(click_publisher, publisher_id), 0, 0, 1, CAST(custom_track = 'qualified' AS INTEGER) FROM linked)
GROUP BY publisher_id
"""

JOB_FUNNEL_LATENCY_SQL = f"""
{_LINKED}
SELECT job_id, count(*) AS applications, count(delay) AS matched, median(delay) / 1000000 AS median_seconds
FROM (SELECT job_id, CASE WHEN event_time - click_time <= INTERVAL 24 HOUR
                          THEN epoch_us(event_time) - epoch_us(click_time) END AS delay FROM linked)
GROUP BY job_id
"""

APPLICATION_CREDITS_SQL = f"""
{_LINKED}
SELECT create_time, job_id, custom_track, event_time,
       CASE WHEN event_time - click_time <= INTERVAL 24 HOUR THEN click_publisher ELSE publisher_id END AS credited_publisher_id,
       CASE WHEN event_time - click_time <= INTERVAL 24 HOUR THEN click_time END AS click_time
FROM linked
"""
