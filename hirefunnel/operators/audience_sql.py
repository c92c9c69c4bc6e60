"""Plain SQL statements of the visitor reports, for checking them on another engine.

They count and pair directly, which is simple and slow.
"""

from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL

_CLICKS = f"""
c AS (SELECT e.*, CAST(e.event_time AS DATE) AS dates, v.visitor_id
      FROM ({CLEAN_EVENTS_SQL}) e LEFT JOIN event_visitor v USING (create_time) WHERE custom_track = 'click')
"""

CAMPAIGN_REACH_SQL = f"""
WITH {_CLICKS},
d AS (SELECT DISTINCT campaign_id, dates FROM c),
s AS (SELECT DISTINCT campaign_id, dates, visitor_id FROM c WHERE visitor_id IS NOT NULL)
SELECT d.campaign_id, d.dates,
       count(DISTINCT s.visitor_id) FILTER (s.dates = d.dates) AS visitors,
       count(DISTINCT s.visitor_id) FILTER (s.dates > d.dates - 7) AS visitors_7d,
       count(DISTINCT s.visitor_id) AS visitors_to_date
FROM d LEFT JOIN s ON s.campaign_id = d.campaign_id AND s.dates <= d.dates
GROUP BY ALL
"""

COMPANY_CLICK_INVOICES_SQL = f"""
WITH RECURSIVE {_CLICKS},
o AS MATERIALIZED (SELECT create_time, visitor_id, job_id, event_time,
                          row_number() OVER (PARTITION BY visitor_id, job_id ORDER BY event_time, create_time) AS n
                   FROM c WHERE visitor_id IS NOT NULL),
charged AS (
  SELECT visitor_id, job_id, event_time, n FROM o WHERE n = 1
  UNION ALL
  SELECT o.visitor_id, o.job_id, min(o.event_time), min(o.n)
  FROM charged p JOIN o ON o.visitor_id = p.visitor_id AND o.job_id = p.job_id AND o.event_time >= p.event_time + INTERVAL 24 HOUR
  GROUP BY o.visitor_id, o.job_id),
paid AS (SELECT create_time FROM o JOIN charged USING (visitor_id, job_id, n)
         UNION ALL SELECT create_time FROM c WHERE visitor_id IS NULL)
SELECT j.company_id, CAST(date_trunc('month', c.event_time) AS DATE) AS month, count(*) AS clicks,
       count(*) - count(p.create_time) AS free_clicks,
       CAST(coalesce(sum(c.bid) FILTER (p.create_time IS NOT NULL), 0) AS BIGINT) AS amount
FROM c LEFT JOIN paid p USING (create_time) LEFT JOIN job j ON j.id = c.job_id
GROUP BY ALL
"""

JOB_RECOMMENDATION_PAIRS_SQL = f"""
WITH {_CLICKS},
s AS (SELECT DISTINCT visitor_id, job_id FROM c WHERE visitor_id IS NOT NULL),
n AS (SELECT job_id, count(*) AS visitors FROM s GROUP BY job_id),
p AS (SELECT a.job_id, b.job_id AS similar_job_id, count(*) AS shared_visitors
      FROM s a JOIN s b ON a.visitor_id = b.visitor_id AND a.job_id <> b.job_id GROUP BY ALL),
r AS (SELECT p.*, shared_visitors / (x.visitors + y.visitors - shared_visitors) AS similarity
      FROM p JOIN n x ON x.job_id = p.job_id JOIN n y ON y.job_id = p.similar_job_id)
SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, shared_visitors DESC, similar_job_id) AS INTEGER) AS rank,
       similar_job_id, shared_visitors, similarity
FROM r QUALIFY rank <= 10
"""
