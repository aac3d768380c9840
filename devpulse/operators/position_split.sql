-- Per repository, the first max(1, floor(0.75 n)) five-week samples train and the rest test.
WITH w AS ({team_weekly_summary}),
o AS (SELECT repo_name, week_start, row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS i,
             count(*) OVER (PARTITION BY repo_name) AS n FROM w),
s AS (SELECT repo_name, week_start, row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS k,
             count(*) OVER (PARTITION BY repo_name) AS samples
      FROM o WHERE i >= 5 AND i <= n - 3)
SELECT repo_name, week_start, k > greatest(1, floor(0.75 * samples)) AS is_test FROM s
