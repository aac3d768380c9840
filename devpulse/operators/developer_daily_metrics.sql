-- Daily developer metrics per date, repo and developer over the scoped events.
WITH scoped AS ({scoped_events})
SELECT event_date, repo_name, actor_login AS developer,
    count(*) FILTER (WHERE event_type = 'PushEvent') AS commits,
    count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS prs_opened,
    count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'reopened') AS prs_reopened,
    count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'closed') AS prs_closed,
    count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'closed' AND pr_merged) AS prs_merged,
    count(*) FILTER (WHERE event_type = 'PullRequestReviewEvent') AS reviews_given,
    count(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
    count(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'reopened') AS issues_reopened,
    count(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'closed') AS issues_closed,
    count(DISTINCT hour(created_at)) AS active_hours
FROM scoped
GROUP BY event_date, repo_name, actor_login
