-- Row count, distinct developers and dates, first and last date of the daily table.
WITH d AS ({developer_daily_metrics})
SELECT count(*) AS row_count, count(DISTINCT developer) AS developers, count(DISTINCT event_date) AS dates,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM d
