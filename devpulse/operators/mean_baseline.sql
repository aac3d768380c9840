-- Test developer-days predicted as exp(mean log(1 + commits) of the training days) - 1.
WITH c AS ({calendar_features}), s AS ({date_split}),
j AS (SELECT c.developer, c.event_date, c.commits, s.is_test FROM c JOIN s USING (developer, event_date)),
b AS (SELECT exp(avg(ln(1 + commits))) - 1 AS p FROM j WHERE NOT is_test)
SELECT developer, event_date, commits AS actual, p AS prediction FROM j, b WHERE is_test
