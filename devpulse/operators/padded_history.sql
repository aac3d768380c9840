-- Five slots per developer: neutral padding first, then the recent rows in date order.
WITH r AS ({recent_engagement}),
m AS (SELECT developer, max(pos) AS m FROM r GROUP BY developer),
slots AS (SELECT developer, CAST(s AS INTEGER) AS slot, m FROM m CROSS JOIN range(1, 6) t(s)),
real AS (SELECT r.*, CAST(r.pos + 5 - m.m AS INTEGER) AS slot FROM r JOIN m USING (developer))
SELECT s.developer, s.slot, x.event_date, x.pos IS NULL AS is_pad,
    CAST(coalesce(x.commits, 0) AS BIGINT) AS commits, CAST(coalesce(x.prs_opened, 0) AS BIGINT) AS prs_opened,
    CAST(coalesce(x.prs_merged, 0) AS BIGINT) AS prs_merged, CAST(coalesce(x.prs_closed, 0) AS BIGINT) AS prs_closed,
    CAST(coalesce(x.reviews_given, 0) AS BIGINT) AS reviews_given,
    CAST(coalesce(x.issues_opened, 0) AS BIGINT) AS issues_opened,
    CAST(coalesce(x.issues_closed, 0) AS BIGINT) AS issues_closed,
    CAST(coalesce(isodow(x.event_date) - 1, 0) AS INTEGER) AS day_of_week,
    CAST(coalesce(CASE WHEN isodow(x.event_date) >= 6 THEN 1 ELSE 0 END, 0) AS INTEGER) AS is_weekend,
    CAST(coalesce(weekofyear(x.event_date), 1) AS INTEGER) AS week_number
FROM slots s LEFT JOIN real x USING (developer, slot)
