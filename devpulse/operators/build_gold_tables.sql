-- Row counts of the four refreshed tables.
SELECT 'scoped_events' AS table_name, (SELECT count(*) FROM ({scoped_events})) AS row_count
UNION ALL SELECT 'developer_daily_metrics', (SELECT count(*) FROM ({developer_daily_metrics}))
UNION ALL SELECT 'pr_lifecycle', (SELECT count(*) FROM ({pr_lifecycle}))
UNION ALL SELECT 'team_weekly_summary', (SELECT count(*) FROM ({team_weekly_summary}))
