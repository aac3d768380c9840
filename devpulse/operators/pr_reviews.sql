-- Per PR: reviews and reviews by state.
SELECT repo_name, number AS pr_number, count(*) AS reviews_count,
    count(*) FILTER (WHERE review_state = 'approved') AS approvals_count,
    count(*) FILTER (WHERE review_state = 'changes_requested') AS changes_requested_count,
    count(*) FILTER (WHERE review_state = 'commented') AS commented_count
FROM ({scoped_events})
WHERE event_type = 'PullRequestReviewEvent' AND number IS NOT NULL
GROUP BY 1, 2
