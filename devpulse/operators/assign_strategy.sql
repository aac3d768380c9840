-- Team weeks (active tracked repos with a team) assigned to the nearest strategy arm, lowest arm on ties.
WITH w AS ({team_weekly_summary}),
tw AS (
    SELECT t.team, w.week_start, CAST(sum(w.commits) AS BIGINT) AS commits, CAST(sum(w.prs_opened) AS BIGINT) AS prs_opened,
        CAST(sum(w.reviews_given) AS BIGINT) AS reviews_given
    FROM w JOIN (SELECT DISTINCT repo_name, team FROM tracked_repos WHERE active AND team IS NOT NULL) t USING (repo_name)
    GROUP BY 1, 2
), arms AS (SELECT * FROM (VALUES (0, 50, 60), (1, 120, 30), (2, 80, 45), (3, 150, 40), (4, 70, 50), (5, 130, 70)) a(arm, rt, pc))
SELECT team, week_start, commits, prs_opened, reviews_given,
    CAST(arg_min(arm, (abs(reviews_given - rt) + 0.5 * abs(prs_opened - pc), arm)) AS INTEGER) AS arm,
    min(abs(reviews_given - rt) + 0.5 * abs(prs_opened - pc)) AS distance
FROM tw CROSS JOIN arms
GROUP BY 1, 2, 3, 4, 5
