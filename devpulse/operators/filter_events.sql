-- Raw archive rows of active tracked repos (exact names) and the four metric event types, every shard.
SELECT event_id, type, actor, repo, payload, created_at, period
FROM gh_events
WHERE repo.name IN (SELECT repo_name FROM tracked_repos WHERE active)
  AND type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'IssuesEvent')
