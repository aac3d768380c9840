-- Scoped events per Monday week and weekday over the five weeks before 2026-02-01, zero-filled, as % of the busiest cell.
WITH s AS ({scoped_events}),
weeks AS (SELECT CAST(date_trunc('week', DATE '2026-01-31') - INTERVAL (7 * i) DAY AS DATE) AS week_start FROM range(5) t(i)),
cells AS (SELECT week_start, CAST(d AS INTEGER) AS day_of_week FROM weeks CROSS JOIN range(7) t(d)),
counted AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week,
                   count(*) AS events FROM s GROUP BY 1, 2),
grid AS (SELECT c.week_start, c.day_of_week, coalesce(n.events, 0) AS events FROM cells c LEFT JOIN counted n USING (week_start, day_of_week))
SELECT week_start, day_of_week, events,
    CASE WHEN max(events) OVER () = 0 THEN 0.0 ELSE 100.0 * events / max(events) OVER () END AS pct
FROM grid
