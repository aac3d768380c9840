-- After the new shard is merged, the daily table equals a rebuild over all three shards.
SELECT * FROM ({developer_daily_metrics})
