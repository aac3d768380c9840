-- Five lagged copies of ten features per developer row (rows ordered by date, then repo); rows with fewer
-- than five previous rows are dropped.
WITH d AS (
    SELECT *, CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week,
        CAST(CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        CAST(weekofyear(event_date) AS INTEGER) AS week_number
    FROM ({developer_daily_metrics})
), l AS (
SELECT developer, event_date, repo_name, commits, row_number() OVER w AS rn,
    CAST(lag(prs_opened, 1) OVER w AS BIGINT) AS prs_opened_lag1,
    CAST(lag(prs_opened, 2) OVER w AS BIGINT) AS prs_opened_lag2,
    CAST(lag(prs_opened, 3) OVER w AS BIGINT) AS prs_opened_lag3,
    CAST(lag(prs_opened, 4) OVER w AS BIGINT) AS prs_opened_lag4,
    CAST(lag(prs_opened, 5) OVER w AS BIGINT) AS prs_opened_lag5,
    CAST(lag(prs_merged, 1) OVER w AS BIGINT) AS prs_merged_lag1,
    CAST(lag(prs_merged, 2) OVER w AS BIGINT) AS prs_merged_lag2,
    CAST(lag(prs_merged, 3) OVER w AS BIGINT) AS prs_merged_lag3,
    CAST(lag(prs_merged, 4) OVER w AS BIGINT) AS prs_merged_lag4,
    CAST(lag(prs_merged, 5) OVER w AS BIGINT) AS prs_merged_lag5,
    CAST(lag(prs_closed, 1) OVER w AS BIGINT) AS prs_closed_lag1,
    CAST(lag(prs_closed, 2) OVER w AS BIGINT) AS prs_closed_lag2,
    CAST(lag(prs_closed, 3) OVER w AS BIGINT) AS prs_closed_lag3,
    CAST(lag(prs_closed, 4) OVER w AS BIGINT) AS prs_closed_lag4,
    CAST(lag(prs_closed, 5) OVER w AS BIGINT) AS prs_closed_lag5,
    CAST(lag(reviews_given, 1) OVER w AS BIGINT) AS reviews_given_lag1,
    CAST(lag(reviews_given, 2) OVER w AS BIGINT) AS reviews_given_lag2,
    CAST(lag(reviews_given, 3) OVER w AS BIGINT) AS reviews_given_lag3,
    CAST(lag(reviews_given, 4) OVER w AS BIGINT) AS reviews_given_lag4,
    CAST(lag(reviews_given, 5) OVER w AS BIGINT) AS reviews_given_lag5,
    CAST(lag(issues_opened, 1) OVER w AS BIGINT) AS issues_opened_lag1,
    CAST(lag(issues_opened, 2) OVER w AS BIGINT) AS issues_opened_lag2,
    CAST(lag(issues_opened, 3) OVER w AS BIGINT) AS issues_opened_lag3,
    CAST(lag(issues_opened, 4) OVER w AS BIGINT) AS issues_opened_lag4,
    CAST(lag(issues_opened, 5) OVER w AS BIGINT) AS issues_opened_lag5,
    CAST(lag(issues_closed, 1) OVER w AS BIGINT) AS issues_closed_lag1,
    CAST(lag(issues_closed, 2) OVER w AS BIGINT) AS issues_closed_lag2,
    CAST(lag(issues_closed, 3) OVER w AS BIGINT) AS issues_closed_lag3,
    CAST(lag(issues_closed, 4) OVER w AS BIGINT) AS issues_closed_lag4,
    CAST(lag(issues_closed, 5) OVER w AS BIGINT) AS issues_closed_lag5,
    CAST(lag(active_hours, 1) OVER w AS BIGINT) AS active_hours_lag1,
    CAST(lag(active_hours, 2) OVER w AS BIGINT) AS active_hours_lag2,
    CAST(lag(active_hours, 3) OVER w AS BIGINT) AS active_hours_lag3,
    CAST(lag(active_hours, 4) OVER w AS BIGINT) AS active_hours_lag4,
    CAST(lag(active_hours, 5) OVER w AS BIGINT) AS active_hours_lag5,
    CAST(lag(day_of_week, 1) OVER w AS BIGINT) AS day_of_week_lag1,
    CAST(lag(day_of_week, 2) OVER w AS BIGINT) AS day_of_week_lag2,
    CAST(lag(day_of_week, 3) OVER w AS BIGINT) AS day_of_week_lag3,
    CAST(lag(day_of_week, 4) OVER w AS BIGINT) AS day_of_week_lag4,
    CAST(lag(day_of_week, 5) OVER w AS BIGINT) AS day_of_week_lag5,
    CAST(lag(is_weekend, 1) OVER w AS BIGINT) AS is_weekend_lag1,
    CAST(lag(is_weekend, 2) OVER w AS BIGINT) AS is_weekend_lag2,
    CAST(lag(is_weekend, 3) OVER w AS BIGINT) AS is_weekend_lag3,
    CAST(lag(is_weekend, 4) OVER w AS BIGINT) AS is_weekend_lag4,
    CAST(lag(is_weekend, 5) OVER w AS BIGINT) AS is_weekend_lag5,
    CAST(lag(week_number, 1) OVER w AS BIGINT) AS week_number_lag1,
    CAST(lag(week_number, 2) OVER w AS BIGINT) AS week_number_lag2,
    CAST(lag(week_number, 3) OVER w AS BIGINT) AS week_number_lag3,
    CAST(lag(week_number, 4) OVER w AS BIGINT) AS week_number_lag4,
    CAST(lag(week_number, 5) OVER w AS BIGINT) AS week_number_lag5
FROM d
WINDOW w AS (PARTITION BY developer ORDER BY event_date, repo_name)
)
SELECT * EXCLUDE (rn) FROM l WHERE rn > 5
