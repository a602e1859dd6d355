"""DuckDB statements that state what the action reports return."""

ACTION_WINDOW_COUNTS_SQL = """
SELECT action, time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end, COUNT(*) AS count
FROM device_actions WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

ACTION_WINDOW_TOTALS_SQL = """
SELECT action, COUNT(*) AS total_count FROM device_actions WHERE event_time IS NOT NULL GROUP BY 1"""

ACTION_TIMELINE_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end, action
           FROM device_actions WHERE event_time IS NOT NULL)
SELECT window_end, strftime(window_end, '%b-%d %H:%M') AS label,
       COUNT(*) FILTER (WHERE action = 'open') AS opens, COUNT(*) FILTER (WHERE action = 'close') AS closes
FROM w GROUP BY 1 ORDER BY 1"""
