-- Mean, median, max, adjusted sample skewness and share of positive days of the daily commit totals.
WITH t AS (SELECT CAST(commits AS DOUBLE) AS x FROM ({developer_day_totals})),
m AS (SELECT avg(x) AS mu, count(*) AS n FROM t),
k AS (SELECT avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3 FROM t, m)
SELECT (SELECT avg(x) FROM t) AS mean, (SELECT median(x) FROM t) AS median,
    (SELECT CAST(max(x) AS BIGINT) FROM t) AS max,
    CASE WHEN n < 3 OR m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
    (SELECT avg(CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END) FROM t) AS share_positive
FROM m, k
