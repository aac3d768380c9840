-- Density noise on the scaled profiles: core = at least 3 points (itself included) within 1.5; noise = not core
-- and no core point within 1.5. Exact pairwise distances.
WITH s AS ({standard_scale}),
pairs AS (
    SELECT a.developer AS p, b.developer AS q,
        sqrt(power(a.s_commits - b.s_commits, 2) + power(a.s_prs_opened - b.s_prs_opened, 2)
             + power(a.s_prs_merged - b.s_prs_merged, 2) + power(a.s_reviews_given - b.s_reviews_given, 2)
             + power(a.s_issues_opened - b.s_issues_opened, 2) + power(a.s_issues_closed - b.s_issues_closed, 2)
             + power(a.s_active_hours - b.s_active_hours, 2)) AS d
    FROM s a CROSS JOIN s b
), core AS (SELECT p AS developer, count(*) FILTER (WHERE d <= 1.5) >= 3 AS is_core FROM pairs GROUP BY p),
reach AS (SELECT DISTINCT pairs.p AS developer FROM pairs JOIN core c ON c.developer = pairs.q AND c.is_core WHERE pairs.d <= 1.5)
SELECT c.developer, c.is_core, NOT c.is_core AND r.developer IS NULL AS dbscan_outlier
FROM core c LEFT JOIN reach r USING (developer)
