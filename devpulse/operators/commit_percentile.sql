-- Average rank of each developer's mean daily commits (ties share their mean rank) over the developer count.
WITH p AS ({developer_profiles})
SELECT developer, commits,
    (rank() OVER (ORDER BY commits) + (count(*) OVER (PARTITION BY commits) - 1) / 2.0) / count(*) OVER () AS p
FROM p
