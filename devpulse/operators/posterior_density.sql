-- Beta density of every team and arm on x = i / 199, i = 0..199 (0^0 = 1).
WITH p AS ({strategy_posteriors}),
g AS (SELECT team, arm, alpha_wins AS a, beta_losses AS b, CAST(i AS INTEGER) AS i, i / 199.0 AS x FROM p CROSS JOIN range(200) t(i))
SELECT team, arm, i, x,
    CASE WHEN a = 1 THEN 1.0 ELSE pow(x, a - 1) END * CASE WHEN b = 1 THEN 1.0 ELSE pow(1 - x, b - 1) END
        * exp(lgamma(a + b) - lgamma(a) - lgamma(b)) AS density
FROM g
