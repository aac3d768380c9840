-- Distinct event types and review states of the scoped events, NULL counted once.
WITH s AS ({scoped_events})
SELECT 'event_type' AS column_name, event_type AS value FROM s
UNION
SELECT 'review_state' AS column_name, review_state AS value FROM s
