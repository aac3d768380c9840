-- Per developer: mean of each profile metric over all of the developer's daily rows.
WITH daily AS ({developer_daily_metrics})
SELECT developer, avg(commits) AS commits, avg(prs_opened) AS prs_opened, avg(prs_merged) AS prs_merged,
    avg(reviews_given) AS reviews_given, avg(issues_opened) AS issues_opened, avg(issues_closed) AS issues_closed,
    avg(active_hours) AS active_hours
FROM daily
GROUP BY developer
