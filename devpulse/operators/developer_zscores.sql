-- Own-baseline z-scores per daily row: (x - mean) / max(sample std, 0.01), 0 without a sample std.
WITH d AS ({developer_daily_metrics})
SELECT developer, event_date, repo_name, commits, reviews_given, active_hours,
    coalesce((commits - avg(commits) OVER w) / greatest(stddev_samp(commits) OVER w, 0.01), 0) AS z_commits,
    coalesce((prs_opened - avg(prs_opened) OVER w) / greatest(stddev_samp(prs_opened) OVER w, 0.01), 0) AS z_prs_opened,
    coalesce((prs_merged - avg(prs_merged) OVER w) / greatest(stddev_samp(prs_merged) OVER w, 0.01), 0) AS z_prs_merged,
    coalesce((reviews_given - avg(reviews_given) OVER w) / greatest(stddev_samp(reviews_given) OVER w, 0.01), 0) AS z_reviews_given,
    coalesce((issues_closed - avg(issues_closed) OVER w) / greatest(stddev_samp(issues_closed) OVER w, 0.01), 0) AS z_issues_closed,
    coalesce((active_hours - avg(active_hours) OVER w) / greatest(stddev_samp(active_hours) OVER w, 0.01), 0) AS z_active_hours
FROM d
WINDOW w AS (PARTITION BY developer)
