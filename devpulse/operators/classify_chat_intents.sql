-- Best intent per non-blank message from weighted substring clauses plus a page bonus; 'fallback' at 0.
WITH m AS (
    SELECT row_number() OVER () AS rid, message_id, session_id, page, lower(replace(text, 'İ', 'i')) AS t
    FROM chat_messages WHERE text IS NOT NULL AND trim(text) <> ''
), clause AS (
    SELECT m.rid, r.intent, r.intent_rank,
        CASE WHEN r.kind = 'any' AND len(list_filter(r.terms, lambda x: contains(m.t, x))) > 0
                  AND len(list_filter(r.excluded, lambda x: contains(m.t, x))) = 0 THEN r.weight
             WHEN r.kind = 'all' AND len(list_filter(r.terms, lambda x: contains(m.t, x))) = len(r.terms)
                  AND len(list_filter(r.excluded, lambda x: contains(m.t, x))) = 0 THEN r.weight
             WHEN r.kind = 'page' AND m.page = r.page THEN r.weight
             ELSE 0 END AS pts
    FROM m CROSS JOIN intent_rules r
), per_intent AS (
    SELECT rid, intent, intent_rank, sum(pts) AS score FROM clause GROUP BY rid, intent, intent_rank
), best AS (
    SELECT rid, arg_max(intent, (score, -intent_rank)) AS intent, max(score) AS score FROM per_intent GROUP BY rid
)
SELECT m.message_id, m.session_id, CASE WHEN b.score > 0 THEN b.intent ELSE 'fallback' END AS intent,
    CAST(b.score AS BIGINT) AS score
FROM m JOIN best b USING (rid)
