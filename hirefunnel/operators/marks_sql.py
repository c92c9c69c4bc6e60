"""Plain SQL statements of the marks and the generator's pools, for checking them on another engine."""

from hirefunnel.operators.prepare_sql import EVENT_TIME_SQL

SOURCE_MARK_SQL = f"SELECT max({EVENT_TIME_SQL}) AS source_mark FROM tracking"

TARGET_MARK_SQL = """
SELECT coalesce(max(timezone('UTC', updated_at)), TIMESTAMP '1998-01-01 23:59:59') AS target_mark
FROM fact_history
"""

HAS_NEW_DATA_SQL = f"""
SELECT s.source_mark, t.target_mark, coalesce(s.source_mark > t.target_mark, false) AS has_new_data
FROM ({SOURCE_MARK_SQL}) s, ({TARGET_MARK_SQL}) t
"""

DISTINCT_PUBLISHERS_SQL = "SELECT DISTINCT id AS publisher_id FROM master_publisher WHERE id IS NOT NULL"

VALUE_POOLS_SQL = """
SELECT 'job' AS pool, id AS value, CAST(1 AS BIGINT) AS weight FROM (SELECT DISTINCT id FROM job WHERE id IS NOT NULL)
UNION ALL
SELECT 'campaign', campaign_id, count(*) FROM job WHERE campaign_id IS NOT NULL GROUP BY campaign_id
UNION ALL
SELECT 'group', group_id, count(*) FROM job WHERE group_id IS NOT NULL GROUP BY group_id
UNION ALL
SELECT 'publisher', id, 1 FROM (SELECT DISTINCT id FROM master_publisher WHERE id IS NOT NULL)
"""
