"""Plain SQL statements of the preparation operators, for checking them on another engine.

Each constant states, in DuckDB SQL over tables named ``tracking``, ``job``,
``master_publisher`` and ``fact_history``, what the operator of the same name
returns. Tests run them and compare with the Spark results.
"""

# Accepted event-time text and its parse, as in hirefunnel.functions.timeparse.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')"
    r" THEN try_cast(replace(ts, 'T', ' ') AS TIMESTAMP) END"
)

# The counted events: once per create_time, parsable ts, a job, one of the four types.
CLEAN_EVENTS_SQL = f"""
WITH one AS (SELECT DISTINCT ON (create_time) *, {EVENT_TIME_SQL} AS event_time FROM tracking)
SELECT create_time, event_time, job_id, custom_track,
       CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE bid END AS bid,
       coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id,
       coalesce(publisher_id, 0) AS publisher_id
FROM one
WHERE event_time IS NOT NULL AND job_id IS NOT NULL
  AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
"""

EVENT_SCAN_SQL = """
SELECT ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM tracking
"""

DROP_JOBLESS_EVENTS_SQL = "SELECT * FROM tracking WHERE job_id IS NOT NULL"

EVENT_TYPE_FILTER_SQL = "SELECT * FROM tracking WHERE custom_track = 'click'"

NULL_ID_DEFAULTS_SQL = """
SELECT create_time,
       CASE WHEN custom_track = 'click' AND bid IS NULL THEN 0 ELSE bid END AS bid,
       coalesce(campaign_id, 0) AS campaign_id, custom_track,
       coalesce(group_id, 0) AS group_id, coalesce(job_id, 0) AS job_id,
       coalesce(publisher_id, 0) AS publisher_id, ts
FROM tracking
"""

TIME_BUCKETS_SQL = f"""
SELECT create_time, CAST({EVENT_TIME_SQL} AS DATE) AS dates,
       CAST(hour({EVENT_TIME_SQL}) AS INTEGER) AS hours
FROM tracking
"""

EVENT_DEDUP_SQL = "SELECT DISTINCT ON (create_time) * FROM tracking"

EVENTS_SINCE_SQL = f"""
SELECT * FROM tracking WHERE {EVENT_TIME_SQL} >= TIMESTAMP '2026-05-04 06:00:00'
"""
