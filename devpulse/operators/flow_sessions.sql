-- Sessions per developer-day split at gaps over 30 minutes; deep-work hours (sessions of 60+ minutes), share, repo switches.
WITH s AS ({scoped_events}),
o AS (
    SELECT actor_login, event_date, created_at, repo_name,
        lag(created_at) OVER w AS pt, lag(repo_name) OVER w AS pr,
        row_number() OVER w AS rn
    FROM s WINDOW w AS (PARTITION BY actor_login, event_date ORDER BY created_at, repo_name)
), m AS (
    SELECT *, CASE WHEN pt IS NULL OR epoch_us(created_at) - epoch_us(pt) > 1800000000 THEN 1 ELSE 0 END AS new_s,
        CASE WHEN pr IS NOT NULL AND pr <> repo_name THEN 1 ELSE 0 END AS sw
    FROM o
), sid AS (
    SELECT *, sum(new_s) OVER (PARTITION BY actor_login, event_date ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sess FROM m
), per AS (
    SELECT actor_login, event_date, sess, (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 3600000000.0 AS h,
        sum(sw) AS sw FROM sid GROUP BY 1, 2, 3
)
SELECT actor_login AS developer, event_date, count(*) AS sessions,
    coalesce(sum(h) FILTER (WHERE h >= 1.0), 0.0) AS deep_hours,
    CASE WHEN sum(h) = 0 THEN NULL ELSE coalesce(sum(h) FILTER (WHERE h >= 1.0), 0.0) / sum(h) END AS deep_share,
    CAST(sum(sw) AS BIGINT) AS repo_switches
FROM per GROUP BY 1, 2
