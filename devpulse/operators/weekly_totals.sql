-- Organisation-wide weekly series: repository weeks summed, the average column summed too.
WITH weekly AS ({team_weekly_summary})
SELECT week_start, CAST(sum(commits) AS BIGINT) AS commits, CAST(sum(prs_opened) AS BIGINT) AS prs_opened,
    CAST(sum(prs_merged) AS BIGINT) AS prs_merged, CAST(sum(reviews_given) AS BIGINT) AS reviews_given,
    sum(avg_active_hours_per_dev_day) AS avg_active_hours_per_dev_day
FROM weekly
GROUP BY week_start
