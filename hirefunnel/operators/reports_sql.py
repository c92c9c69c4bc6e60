"""Plain SQL statements of the recruiting reports, for checking them on another engine."""

from hirefunnel.operators.prepare_sql import CLEAN_EVENTS_SQL

_CE = f"(SELECT *, CAST(event_time AS DATE) AS dates FROM ({CLEAN_EVENTS_SQL}))"


def _n(t):
    return f"count(*) FILTER (WHERE custom_track = '{t}')"


_APPS = "count(*) FILTER (WHERE custom_track IN ('qualified', 'unqualified'))"
_SPEND = "CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT)"

DAILY_JOB_FUNNEL_SQL = f"""
SELECT job_id, dates, {_n('click')} AS clicks, {_SPEND} AS spend, {_n('conversion')} AS conversions,
       {_n('qualified')} AS qualified, {_n('unqualified')} AS unqualified,
       CASE WHEN {_n('click')} > 0 THEN {_n('conversion')} / {_n('click')} END AS conversion_rate
FROM {_CE} GROUP BY job_id, dates
"""

PUBLISHER_DAILY_PERFORMANCE_SQL = f"""
SELECT publisher_id, dates, {_n('click')} AS clicks, {_SPEND} AS spend,
       CASE WHEN {_n('click')} > 0 THEN {_SPEND} / {_n('click')} END AS mean_bid,
       {_n('conversion')} AS conversions, {_APPS} AS applications
FROM {_CE} GROUP BY publisher_id, dates
"""

CAMPAIGN_DAILY_FUNNEL_SQL = f"""
SELECT campaign_id, dates, {_n('click')} AS clicks, {_n('conversion')} AS conversions,
       {_n('qualified')} AS qualified, {_n('unqualified')} AS unqualified, {_SPEND} AS spend
FROM {_CE} GROUP BY campaign_id, dates
"""

COST_PER_APPLICATION_SQL = f"""
SELECT job_id, {_SPEND} AS spend, {_APPS} AS applications, {_n('qualified')} AS qualified,
       CASE WHEN {_APPS} > 0 THEN {_SPEND} / {_APPS} END AS cost_per_application,
       CASE WHEN {_n('qualified')} > 0 THEN {_SPEND} / {_n('qualified')} END AS cost_per_qualified
FROM {_CE} GROUP BY job_id
"""

PUBLISHER_CONVERSION_RATES_SQL = f"""
SELECT publisher_id, {_n('click')} AS clicks, {_n('conversion')} AS conversions,
       {_n('qualified')} AS qualified, {_n('unqualified')} AS unqualified,
       CASE WHEN {_n('click')} > 0 THEN {_n('conversion')} / {_n('click')} END AS conversion_rate,
       CASE WHEN {_APPS} > 0 THEN {_n('qualified')} / {_APPS} END AS qualified_rate
FROM {_CE} GROUP BY publisher_id
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hours, {_n('click')} AS clicks, {_APPS} AS applications,
       {_n('click')} / NULLIF((SELECT count(*) FROM {_CE} WHERE custom_track = 'click'), 0) AS click_share
FROM {_CE} GROUP BY 1
"""

TOP_JOBS_PER_DAY_SQL = f"""
SELECT dates, CAST(rank AS INTEGER) AS rank, job_id, clicks FROM (
  SELECT dates, job_id, count(*) AS clicks,
         row_number() OVER (PARTITION BY dates ORDER BY count(*) DESC, job_id) AS rank
  FROM {_CE} WHERE custom_track = 'click' GROUP BY dates, job_id)
WHERE rank <= 10
"""

ROLLING_7DAY_JOB_CLICKS_SQL = f"""
WITH d AS (SELECT job_id, dates, count(*) AS clicks FROM {_CE} WHERE custom_track = 'click' GROUP BY ALL)
SELECT a.job_id, a.dates, a.clicks, CAST(sum(b.clicks) AS BIGINT) AS clicks_7d
FROM d a JOIN d b ON a.job_id = b.job_id AND b.dates BETWEEN a.dates - 6 AND a.dates
GROUP BY a.job_id, a.dates, a.clicks
"""


FUNNEL_ROLLUP_SQL = f"""
WITH e AS (SELECT c.*, j.company_id FROM {_CE} c LEFT JOIN job j ON j.id = c.job_id)
SELECT CAST(3 - (grouping(company_id) + grouping(campaign_id) + grouping(publisher_id)) AS INTEGER) AS level,
       company_id, campaign_id, publisher_id,
       {_n('click')} AS clicks, {_n('conversion')} AS conversions, {_n('qualified')} AS qualified,
       {_n('unqualified')} AS unqualified, {_SPEND} AS spend
FROM e GROUP BY ROLLUP (company_id, campaign_id, publisher_id)
"""

IDLE_JOBS_SQL = f"""
SELECT id AS job_id, company_id, timezone('UTC', created_at) AS created_at FROM job
WHERE id NOT IN (SELECT job_id FROM {_CE})
"""

COMPANY_DAILY_SPEND_SQL = f"""
SELECT j.company_id, c.dates, {_n('click')} AS clicks, {_SPEND} AS spend, {_APPS} AS applications,
       count(DISTINCT c.job_id) FILTER (WHERE custom_track = 'click') AS jobs_clicked
FROM {_CE} c LEFT JOIN job j ON j.id = c.job_id
GROUP BY j.company_id, c.dates
"""

ENTITY_LAST_SEEN_SQL = f"""
SELECT job_id, publisher_id, campaign_id, group_id, max(event_time) AS last_event_time,
       max(event_time) FILTER (WHERE custom_track = 'click') AS last_click_time,
       max(event_time) FILTER (WHERE custom_track = 'unqualified') AS last_unqualified_time
FROM {_CE} GROUP BY ALL
"""

PUBLISHER_QUALITY_SCORE_SQL = f"""
WITH p AS (
  SELECT publisher_id, {_APPS} AS applications, {_n('qualified')} AS qualified
  FROM {_CE} GROUP BY publisher_id HAVING {_APPS} > 0),
o AS (SELECT sum(qualified) / sum(applications) AS overall_rate FROM p),
s AS (SELECT p.*, (qualified + 20.0 * o.overall_rate) / (applications + 20.0) AS smoothed_rate FROM p, o)
SELECT publisher_id, applications, qualified, qualified / applications AS qualified_rate, smoothed_rate,
       CAST(row_number() OVER (ORDER BY smoothed_rate DESC, publisher_id) AS INTEGER) AS rank
FROM s
"""

CAMPAIGN_DAILY_PACING_SQL = f"""
WITH d AS (SELECT campaign_id, dates, CAST(sum(bid) AS BIGINT) AS spend, count(*) AS clicks
           FROM {_CE} WHERE custom_track = 'click' GROUP BY ALL),
t AS (SELECT a.campaign_id, a.dates, a.spend, a.clicks,
             coalesce((SELECT sum(b.spend) FROM d b WHERE b.campaign_id = a.campaign_id
                       AND b.dates BETWEEN a.dates - 7 AND a.dates - 1), 0) / 7.0 AS trailing_daily_spend
      FROM d a)
SELECT *, CASE WHEN trailing_daily_spend <> 0 THEN spend / trailing_daily_spend END AS pace FROM t
"""
