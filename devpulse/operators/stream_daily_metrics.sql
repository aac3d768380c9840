-- Once caught up, the streamed daily table equals the batch daily table.
SELECT * FROM ({developer_daily_metrics})
