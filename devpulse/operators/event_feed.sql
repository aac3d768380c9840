-- The 20 newest scoped events with positions, ties ordered by type, repo, actor, action and number.
WITH s AS ({scoped_events})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_type, repo_name, actor_login,
                                      action NULLS FIRST, number NULLS FIRST) AS INTEGER) AS pos,
    created_at, event_type, repo_name, actor_login, action, number
FROM s
ORDER BY pos
LIMIT 20
