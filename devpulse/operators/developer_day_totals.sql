-- Per developer and date: base metrics summed over repositories.
WITH daily AS ({developer_daily_metrics})
SELECT developer, event_date,
    CAST(sum(commits) AS BIGINT) AS commits, CAST(sum(prs_opened) AS BIGINT) AS prs_opened,
    CAST(sum(prs_merged) AS BIGINT) AS prs_merged, CAST(sum(prs_closed) AS BIGINT) AS prs_closed,
    CAST(sum(reviews_given) AS BIGINT) AS reviews_given, CAST(sum(issues_opened) AS BIGINT) AS issues_opened,
    CAST(sum(issues_closed) AS BIGINT) AS issues_closed, CAST(sum(active_hours) AS BIGINT) AS active_hours
FROM daily
GROUP BY developer, event_date
