-- Active developer-days split at the distinct date with zero-based index floor(0.75 m).
WITH a AS ({active_developers}),
d AS (SELECT event_date, row_number() OVER (ORDER BY event_date) - 1 AS idx, count(*) OVER () AS m
      FROM (SELECT DISTINCT event_date FROM a)),
c AS (SELECT event_date AS cutoff FROM d WHERE idx = least(m - 1, floor(0.75 * m)))
SELECT a.developer, a.event_date, c.cutoff, a.event_date >= c.cutoff AS is_test FROM a, c
