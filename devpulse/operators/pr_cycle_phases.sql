-- Mean hours of merged PRs per repo: opening to first review, to first approval, to merge (reviews inside the span).
WITH s AS ({scoped_events}),
prs AS (
    SELECT repo_name, number,
        min(created_at) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS o,
        min(created_at) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'closed' AND pr_merged) AS m
    FROM s WHERE number IS NOT NULL GROUP BY 1, 2
), merged AS (SELECT * FROM prs WHERE o IS NOT NULL AND m IS NOT NULL),
rev AS (
    SELECT p.repo_name, p.number, p.o, p.m,
        min(r.created_at) AS rv, min(r.created_at) FILTER (WHERE r.review_state = 'approved') AS ap
    FROM merged p LEFT JOIN s r ON r.repo_name = p.repo_name AND r.number = p.number
        AND r.event_type = 'PullRequestReviewEvent' AND r.created_at BETWEEN p.o AND p.m
    GROUP BY 1, 2, 3, 4
)
SELECT repo_name, count(*) AS merged_prs,
    avg((epoch_us(rv) - epoch_us(o)) / 3600000000.0) AS avg_hours_to_first_review,
    avg((epoch_us(ap) - epoch_us(rv)) / 3600000000.0) AS avg_hours_to_first_approval,
    avg((epoch_us(m) - epoch_us(coalesce(ap, rv, o))) / 3600000000.0) AS avg_hours_to_merge
FROM rev GROUP BY repo_name
