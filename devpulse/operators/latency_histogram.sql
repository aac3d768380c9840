-- Cumulative latency buckets per model over calls with a duration, with total seconds and call count.
WITH calls AS (SELECT model, seconds FROM model_calls WHERE seconds IS NOT NULL),
bounds AS (SELECT * FROM (VALUES ('0.01', 0.01), ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5),
                                 ('1.0', 1.0), ('2.0', 2.0), ('+Inf', 'inf'::DOUBLE)) AS b(le, bound)),
totals AS (SELECT model, sum(seconds) AS sum_seconds, count(*) AS call_count FROM calls GROUP BY model)
SELECT t.model, b.le, count(c.seconds) AS cumulative_count, t.sum_seconds, t.call_count
FROM totals t CROSS JOIN bounds b LEFT JOIN calls c ON c.model = t.model AND c.seconds <= b.bound
GROUP BY t.model, b.le, t.sum_seconds, t.call_count
