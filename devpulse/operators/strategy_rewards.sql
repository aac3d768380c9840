-- Per team and arm: weeks and mean reward (commits over the team's best week) to three places.
WITH a AS ({assign_strategy}),
r AS (SELECT *, commits / nullif(max(commits) OVER (PARTITION BY team), 0) AS reward FROM a)
SELECT team, arm, count(*) AS weeks, round_even(avg(reward), 3) AS mean_reward FROM r GROUP BY 1, 2
