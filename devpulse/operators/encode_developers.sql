-- Zero-based developer codes in code-point order of the login.
WITH d AS (SELECT DISTINCT developer FROM ({developer_daily_metrics}))
SELECT developer, CAST(dense_rank() OVER (ORDER BY developer) - 1 AS BIGINT) AS developer_code FROM d
