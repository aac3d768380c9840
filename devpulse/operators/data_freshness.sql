-- Fractional hours from the newest week start and the newest event date to 2026-02-01 00:00 UTC.
WITH w AS ({team_weekly_summary}), d AS ({developer_daily_metrics})
SELECT 'weekly' AS dataset,
    (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(CAST((SELECT max(week_start) FROM w) AS TIMESTAMP))) / 3600000000.0 AS hours
UNION ALL
SELECT 'daily',
    (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(CAST((SELECT max(event_date) FROM d) AS TIMESTAMP))) / 3600000000.0
