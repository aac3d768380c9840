-- Weekly repository summary: Monday weeks, summed activity, mean active hours per developer-day.
WITH daily AS ({developer_daily_metrics})
SELECT repo_name, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
    CAST(sum(commits) AS BIGINT) AS commits, CAST(sum(prs_opened) AS BIGINT) AS prs_opened,
    CAST(sum(prs_merged) AS BIGINT) AS prs_merged, CAST(sum(reviews_given) AS BIGINT) AS reviews_given,
    avg(active_hours) AS avg_active_hours_per_dev_day
FROM daily
GROUP BY 1, 2
