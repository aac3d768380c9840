-- Per PR: earliest close and the any-merge flag (NULL when every flag is NULL).
SELECT repo_name, number AS pr_number, min(created_at) AS closed_at, bool_or(pr_merged) AS merged
FROM ({scoped_events})
WHERE event_type = 'PullRequestEvent' AND action = 'closed' AND number IS NOT NULL
GROUP BY 1, 2
