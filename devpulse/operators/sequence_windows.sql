-- Per active developer: the five previous days' sequence features (oldest first) and the day's commits.
WITH c AS (SELECT * FROM ({calendar_features}) WHERE developer IN (SELECT developer FROM ({active_developers}))),
s AS (SELECT DISTINCT cutoff FROM ({date_split})),
w AS (SELECT developer, event_date, commits,
    list([CAST(prs_opened AS DOUBLE), prs_merged, prs_closed, reviews_given, issues_opened, issues_closed,
          day_of_week, is_weekend, week_number]) OVER
        (PARTITION BY developer ORDER BY event_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "window"
    FROM c)
SELECT developer, event_date, "window", commits AS target, event_date >= s.cutoff AS is_test
FROM w, s WHERE len("window") = 5
