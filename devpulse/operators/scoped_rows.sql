-- Scoped archive rows with their shard: active tracked repos (exact names), three default shards, the four
-- metric event types, PR and issue events only when opened/closed/reopened, with the
-- payload fields typed strictly (wrong kinds, invalid JSON and repeated keys give NULL).
WITH src AS (
    SELECT period, created_at, type, repo.name AS repo_name, actor.login AS actor_login, payload
    FROM gh_events
    WHERE period IN ('2025-11', '2025-12', '2026-01')
      AND type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'IssuesEvent')
      AND repo.name IN (SELECT repo_name FROM tracked_repos WHERE active)
), checked AS (
    SELECT *,
        CASE WHEN payload IS NOT NULL AND json_valid(payload)
              AND (json_type(payload) <> 'OBJECT'
                   OR len(json_keys(payload)) = len(list_distinct(json_keys(payload))))
              AND coalesce(len(json_keys(payload, '$.pull_request'))
                           = len(list_distinct(json_keys(payload, '$.pull_request'))), true)
              AND coalesce(len(json_keys(payload, '$.review'))
                           = len(list_distinct(json_keys(payload, '$.review'))), true)
             THEN payload END AS p
    FROM src
), typed AS (
    SELECT period, created_at,
        CAST(created_at AS DATE) AS event_date,
        type AS event_type, repo_name, actor_login,
        CASE WHEN json_type(p, '$.action') = 'VARCHAR' THEN json_extract_string(p, '$.action') END AS action,
        CASE WHEN json_type(p, '$.number') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(p, '$.number') AS BIGINT)
             WHEN json_type(p, '$.number') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(p, '$.number'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(p, '$.number') AS BIGINT) END AS number,
        CASE WHEN json_type(p, '$.pull_request.merged') = 'BOOLEAN'
                  THEN json_extract_string(p, '$.pull_request.merged') = 'true' END AS pr_merged,
        CASE WHEN json_type(p, '$.review.state') = 'VARCHAR'
                  THEN json_extract_string(p, '$.review.state') END AS review_state
    FROM checked
)
SELECT * FROM typed
WHERE event_type IN ('PushEvent', 'PullRequestReviewEvent')
   OR (event_type IN ('PullRequestEvent', 'IssuesEvent') AND action IN ('opened', 'closed', 'reopened'))
