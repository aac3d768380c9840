-- Profiles centred and divided by the population standard deviation (0 for a constant column).
WITH p AS ({developer_profiles})
SELECT developer,
    coalesce((commits - avg(commits) OVER ()) / nullif(stddev_pop(commits) OVER (), 0), 0) AS s_commits,
    coalesce((prs_opened - avg(prs_opened) OVER ()) / nullif(stddev_pop(prs_opened) OVER (), 0), 0) AS s_prs_opened,
    coalesce((prs_merged - avg(prs_merged) OVER ()) / nullif(stddev_pop(prs_merged) OVER (), 0), 0) AS s_prs_merged,
    coalesce((reviews_given - avg(reviews_given) OVER ()) / nullif(stddev_pop(reviews_given) OVER (), 0), 0) AS s_reviews_given,
    coalesce((issues_opened - avg(issues_opened) OVER ()) / nullif(stddev_pop(issues_opened) OVER (), 0), 0) AS s_issues_opened,
    coalesce((issues_closed - avg(issues_closed) OVER ()) / nullif(stddev_pop(issues_closed) OVER (), 0), 0) AS s_issues_closed,
    coalesce((active_hours - avg(active_hours) OVER ()) / nullif(stddev_pop(active_hours) OVER (), 0), 0) AS s_active_hours
FROM p
