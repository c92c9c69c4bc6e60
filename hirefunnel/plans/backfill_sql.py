"""Plain SQL statements of the UUID time decoding and the log repairs, for checking them on another engine."""

from hirefunnel.operators.prepare_sql import EVENT_TIME_SQL

# Canonical version-1 UUID, either case, RFC variant.
V1_SQL = (
    "coalesce(regexp_full_match(create_time, "
    "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}'), false)"
)
# The UUID's time: hex of time_hi (after the version digit), time_mid and time_low, in 100 ns ticks.
UUID_TIME_SQL = (
    "CASE WHEN " + V1_SQL + " THEN make_timestamp(((('0x' || substr(create_time, 16, 3)"
    " || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT"
    " - 122192928000000000) // 10)) END"
)
UUID_TS_SQL = f"strftime({UUID_TIME_SQL}, '%Y-%m-%d %H:%M:%S')"

EVENT_TIME_FROM_UUID_SQL = f"""
SELECT create_time, {UUID_TIME_SQL} AS uuid_time, {UUID_TS_SQL} AS uuid_ts FROM tracking
"""

LOG_BACKFILL_SQL = f"""
SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id,
       CASE WHEN {V1_SQL} THEN {UUID_TS_SQL} ELSE ts END AS ts
FROM tracking
"""

FILL_MISSING_EVENT_TIME_SQL = f"""
SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id,
       CASE WHEN ({EVENT_TIME_SQL}) IS NULL AND {V1_SQL} THEN {UUID_TS_SQL} ELSE ts END AS ts,
       (({EVENT_TIME_SQL}) IS NULL AND {V1_SQL}) AS repaired
FROM tracking
"""

TRACKING_INGEST_VALIDATION_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY create_time) AS copy FROM tracking)
SELECT create_time,
       CASE WHEN copy > 1 THEN 'replay'
            WHEN ({EVENT_TIME_SQL}) IS NULL THEN 'bad_ts'
            WHEN job_id IS NULL THEN 'no_job'
            WHEN custom_track IS NULL
                 OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')
                 THEN 'unknown_type' END AS reason,
       {V1_SQL} AS uuid_ok
FROM n
"""
