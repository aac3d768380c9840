-- Latest-week sums over repositories and distinct developers on the latest date.
WITH w AS ({team_weekly_summary}), d AS ({developer_daily_metrics})
SELECT (SELECT CAST(sum(commits) AS BIGINT) FROM w WHERE week_start = (SELECT max(week_start) FROM w)) AS latest_week_commits,
    (SELECT CAST(sum(prs_opened) AS BIGINT) FROM w WHERE week_start = (SELECT max(week_start) FROM w)) AS latest_week_prs_opened,
    (SELECT CAST(sum(reviews_given) AS BIGINT) FROM w WHERE week_start = (SELECT max(week_start) FROM w)) AS latest_week_reviews,
    (SELECT count(DISTINCT developer) FROM d WHERE event_date = (SELECT max(event_date) FROM d)) AS active_developers_latest_date
