-- Beta posteriors per team and arm: success = reward at or above the team's median reward; unused arms stay 1/1.
WITH a AS ({assign_strategy}),
r AS (SELECT *, commits / nullif(max(commits) OVER (PARTITION BY team), 0) AS reward FROM a),
m AS (SELECT team, median(reward) AS med FROM r GROUP BY team),
w AS (SELECT r.team, r.arm, count(*) FILTER (WHERE coalesce(r.reward >= m.med, false)) AS wins,
             count(*) FILTER (WHERE NOT coalesce(r.reward >= m.med, false)) AS losses
      FROM r JOIN m USING (team) GROUP BY 1, 2),
arms AS (SELECT * FROM (VALUES (0, 'Low Review / High PR', 50, 60, 20), (1, 'High Review / Low PR', 120, 30, 20),
                               (2, 'Balanced', 80, 45, 30), (3, 'Review-Heavy', 150, 40, 25), (4, 'Issue Blitz', 70, 50, 60),
                               (5, 'High Velocity All-in', 130, 70, 50))
         t(arm, strategy, reviews_target, pr_cap, issue_target)),
g AS (SELECT t.team, arms.*, 1 + coalesce(w.wins, 0) AS alpha_wins, 1 + coalesce(w.losses, 0) AS beta_losses
      FROM (SELECT DISTINCT team FROM r) t CROSS JOIN arms LEFT JOIN w ON w.team = t.team AND w.arm = arms.arm)
SELECT team, CAST(arm AS INTEGER) AS arm, strategy, CAST(reviews_target AS INTEGER) AS reviews_target,
    CAST(pr_cap AS INTEGER) AS pr_cap, CAST(issue_target AS INTEGER) AS issue_target,
    round_even(alpha_wins / (alpha_wins + beta_losses), 4) AS posterior_mean,
    CAST(alpha_wins AS BIGINT) AS alpha_wins, CAST(beta_losses AS BIGINT) AS beta_losses,
    row_number() OVER (PARTITION BY team ORDER BY alpha_wins / (alpha_wins + beta_losses) DESC, arm) = 1 AS is_best
FROM g
