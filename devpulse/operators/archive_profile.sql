-- Per shard: rows, distinct events, repeated rows, unreadable payloads, off-month rows, time range.
WITH v AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS p FROM gh_events
), c AS (
    SELECT *, p IS NOT NULL
        AND coalesce(json_type(p) <> 'OBJECT' OR len(json_keys(p)) = len(list_distinct(json_keys(p))), true)
        AND coalesce(len(json_keys(p, '$.pull_request')) = len(list_distinct(json_keys(p, '$.pull_request'))), true)
        AND coalesce(len(json_keys(p, '$.review')) = len(list_distinct(json_keys(p, '$.review'))), true) AS readable
    FROM v
)
SELECT period, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
    count(*) - count(DISTINCT event_id) AS repeated_rows,
    count(*) FILTER (WHERE NOT readable) AS bad_payloads,
    count(*) FILTER (WHERE strftime(created_at, '%Y-%m') <> period) AS off_month,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM c
GROUP BY period
