-- Day totals of developers with at least eight rows.
WITH t AS ({developer_day_totals})
SELECT * FROM t
WHERE developer IN (SELECT developer FROM t GROUP BY developer HAVING count(*) >= 8)
