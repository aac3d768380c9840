-- Weekly regret against the team's best reward and its running sum.
WITH a AS ({assign_strategy}),
r AS (SELECT *, commits / nullif(max(commits) OVER (PARTITION BY team), 0) AS reward FROM a),
g AS (SELECT team, week_start, reward, max(reward) OVER (PARTITION BY team) - reward AS regret FROM r)
SELECT team, week_start, reward, regret,
    sum(regret) OVER (PARTITION BY team ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS cumulative_regret
FROM g
