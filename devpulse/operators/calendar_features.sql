-- Day totals with weekday (Monday 0), weekend flag, ISO week and log(1 + commits).
WITH t AS ({developer_day_totals})
SELECT *, CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week,
    CAST(CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CAST(weekofyear(event_date) AS INTEGER) AS week_number, ln(1 + commits) AS log_commits
FROM t
