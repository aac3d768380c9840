-- Truncated sums of the per-developer daily means, with the developer count.
WITH p AS ({developer_profiles})
SELECT CAST(floor(sum(commits)) AS BIGINT) AS commits, CAST(floor(sum(prs_opened) + sum(prs_merged)) AS BIGINT) AS prs,
    CAST(floor(sum(reviews_given)) AS BIGINT) AS reviews, count(*) AS devs
FROM p
