-- Activity in the 7, 30 and 90 days before 2026-02-01 and the period before each, per rule archetype and 'All'.
WITH d AS ({developer_daily_metrics}), a AS (SELECT developer, archetype FROM ({rule_archetypes})),
days AS (SELECT * FROM (VALUES (7), (30), (90)) t(days)),
tagged AS (
    SELECT d.developer, p.days,
        d.event_date BETWEEN DATE '2026-02-01' - p.days * INTERVAL 1 DAY AND DATE '2026-01-31' AS cur,
        d.event_date BETWEEN DATE '2026-02-01' - 2 * p.days * INTERVAL 1 DAY AND DATE '2026-02-01' - (p.days + 1) * INTERVAL 1 DAY AS prev,
        d.commits, d.prs_opened + d.prs_merged AS prs, d.reviews_given
    FROM d CROSS JOIN days p
), labelled AS (
    SELECT t.*, x.archetype AS label FROM tagged t JOIN a x USING (developer)
    UNION ALL SELECT t.*, 'All' FROM tagged t
), names AS (SELECT DISTINCT archetype AS label FROM a UNION SELECT 'All'),
agg AS (
    SELECT label, days,
        coalesce(sum(commits) FILTER (WHERE cur), 0) AS c1, coalesce(sum(commits) FILTER (WHERE prev), 0) AS c0,
        coalesce(sum(prs) FILTER (WHERE cur), 0) AS p1, coalesce(sum(prs) FILTER (WHERE prev), 0) AS p0,
        coalesce(sum(reviews_given) FILTER (WHERE cur), 0) AS r1, coalesce(sum(reviews_given) FILTER (WHERE prev), 0) AS r0,
        count(DISTINCT developer) FILTER (WHERE cur) AS n1, count(DISTINCT developer) FILTER (WHERE prev) AS n0
    FROM labelled GROUP BY 1, 2
), grid AS (SELECT names.label, days.days FROM names CROSS JOIN days)
SELECT g.label AS archetype, CAST(g.days AS INTEGER) AS days,
    CAST(coalesce(c1, 0) AS BIGINT) AS commits, CAST(coalesce(p1, 0) AS BIGINT) AS prs,
    CAST(coalesce(r1, 0) AS BIGINT) AS reviews, CAST(coalesce(n1, 0) AS BIGINT) AS developers,
    CASE WHEN coalesce(c0, 0) = 0 THEN NULL ELSE 100.0 * (c1 - c0) / c0 END AS commits_change_pct,
    CASE WHEN coalesce(p0, 0) = 0 THEN NULL ELSE 100.0 * (p1 - p0) / p0 END AS prs_change_pct,
    CASE WHEN coalesce(r0, 0) = 0 THEN NULL ELSE 100.0 * (r1 - r0) / r0 END AS reviews_change_pct,
    CASE WHEN coalesce(n0, 0) = 0 THEN NULL ELSE 100.0 * (n1 - n0) / n0 END AS developers_change_pct
FROM grid g LEFT JOIN agg ON agg.label = g.label AND agg.days = g.days
