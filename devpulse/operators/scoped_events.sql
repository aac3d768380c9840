-- Scoped events: the scoped archive rows without their shard column.
SELECT created_at, event_date, event_type, repo_name, actor_login, action, number, pr_merged, review_state
FROM ({scoped_rows})
