-- Active calendar rows scaled by the training rows' range (a zero range divides by 1), unclipped.
WITH c AS ({calendar_features}), s AS ({date_split}),
j AS (SELECT c.*, s.is_test FROM c JOIN s USING (developer, event_date)),
r AS (SELECT
    min(prs_opened) AS a1, max(prs_opened) AS b1, min(prs_merged) AS a2, max(prs_merged) AS b2,
    min(prs_closed) AS a3, max(prs_closed) AS b3, min(reviews_given) AS a4, max(reviews_given) AS b4,
    min(issues_opened) AS a5, max(issues_opened) AS b5, min(issues_closed) AS a6, max(issues_closed) AS b6,
    min(day_of_week) AS a7, max(day_of_week) AS b7, min(is_weekend) AS a8, max(is_weekend) AS b8,
    min(week_number) AS a9, max(week_number) AS b9, min(commits) AS a10, max(commits) AS b10
    FROM j WHERE NOT is_test)
SELECT developer, event_date, is_test,
    (prs_opened - a1) / CASE WHEN b1 = a1 THEN 1.0 ELSE b1 - a1 END AS m_prs_opened,
    (prs_merged - a2) / CASE WHEN b2 = a2 THEN 1.0 ELSE b2 - a2 END AS m_prs_merged,
    (prs_closed - a3) / CASE WHEN b3 = a3 THEN 1.0 ELSE b3 - a3 END AS m_prs_closed,
    (reviews_given - a4) / CASE WHEN b4 = a4 THEN 1.0 ELSE b4 - a4 END AS m_reviews_given,
    (issues_opened - a5) / CASE WHEN b5 = a5 THEN 1.0 ELSE b5 - a5 END AS m_issues_opened,
    (issues_closed - a6) / CASE WHEN b6 = a6 THEN 1.0 ELSE b6 - a6 END AS m_issues_closed,
    (day_of_week - a7) / CASE WHEN b7 = a7 THEN 1.0 ELSE b7 - a7 END AS m_day_of_week,
    (is_weekend - a8) / CASE WHEN b8 = a8 THEN 1.0 ELSE b8 - a8 END AS m_is_weekend,
    (week_number - a9) / CASE WHEN b9 = a9 THEN 1.0 ELSE b9 - a9 END AS m_week_number,
    (commits - a10) / CASE WHEN b10 = a10 THEN 1.0 ELSE b10 - a10 END AS m_commits
FROM j, r
WHERE developer IN (SELECT developer FROM ({active_developers}))
