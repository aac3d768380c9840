-- The first 200 tracked archive rows of the default shards in time order (then event id, then shard).
SELECT created_at, type, repo.name AS repo_name, actor.login AS actor_login
FROM gh_events
WHERE period IN ('2025-11', '2025-12', '2026-01') AND repo.name IN (SELECT repo_name FROM tracked_repos WHERE active)
ORDER BY created_at, event_id, period
LIMIT 200
