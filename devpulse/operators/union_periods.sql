-- Monthly extracts stacked: every scoped row of the three default shards with its shard.
SELECT period, created_at, event_date, event_type, repo_name, actor_login, action, number, pr_merged, review_state
FROM ({scoped_rows})
