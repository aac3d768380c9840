-- First-commit message and sha of each tracked push in shard 2026-01 whose message is a JSON string.
WITH src AS (
    SELECT actor.login AS developer_id, payload, created_at, repo.name AS repo_name
    FROM gh_events
    WHERE period = '2026-01' AND type = 'PushEvent'
      AND repo.name IN (SELECT repo_name FROM tracked_repos WHERE active)
), checked AS (
    SELECT *,
        CASE WHEN payload IS NOT NULL AND json_valid(payload)
              AND (json_type(payload) <> 'OBJECT'
                   OR len(json_keys(payload)) = len(list_distinct(json_keys(payload))))
              AND coalesce(len(json_keys(payload, '$.commits[0]'))
                           = len(list_distinct(json_keys(payload, '$.commits[0]'))), true)
             THEN payload END AS p
    FROM src
)
SELECT developer_id, json_extract_string(p, '$.commits[0].message') AS commit_message,
    CASE WHEN json_type(p, '$.commits[0].sha') = 'VARCHAR' THEN json_extract_string(p, '$.commits[0].sha') END AS commit_sha,
    created_at, repo_name
FROM checked
WHERE json_type(p, '$.commits[0].message') = 'VARCHAR'
