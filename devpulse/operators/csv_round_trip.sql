-- The CSV hand-off reads back as exactly the daily table.
SELECT * FROM ({developer_daily_metrics})
