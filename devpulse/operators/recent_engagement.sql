-- Each developer's five latest day totals, pos 1 for the oldest of them.
WITH t AS ({developer_day_totals}),
r AS (SELECT *, row_number() OVER (PARTITION BY developer ORDER BY event_date DESC) AS rn FROM t)
SELECT developer, CAST(count(*) OVER (PARTITION BY developer) - rn + 1 AS INTEGER) AS pos, event_date, commits,
    prs_opened, prs_merged, prs_closed, reviews_given, issues_opened, issues_closed, active_hours
FROM r WHERE rn <= 5
