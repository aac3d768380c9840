-- Per PR: earliest opened time and its opener (lowest login on ties).
SELECT repo_name, number AS pr_number, min(created_at) AS opened_at,
    arg_min(actor_login, (created_at, actor_login)) AS author_login
FROM ({scoped_events})
WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND number IS NOT NULL
GROUP BY 1, 2
