-- Per repository: five weeks of weekly features (oldest first) and the next three weeks' commits.
WITH w AS ({team_weekly_summary}),
o AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS i,
             count(*) OVER (PARTITION BY repo_name) AS n FROM w),
h AS (SELECT repo_name, week_start, i, n,
    list([CAST(commits AS DOUBLE), CAST(prs_opened AS DOUBLE), CAST(prs_merged AS DOUBLE),
          CAST(reviews_given AS DOUBLE), avg_active_hours_per_dev_day]) OVER
        (PARTITION BY repo_name ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history,
    list(commits) OVER (PARTITION BY repo_name ORDER BY week_start ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS horizon
    FROM o)
SELECT repo_name, week_start, history, horizon FROM h WHERE len(history) = 5 AND len(horizon) = 3
