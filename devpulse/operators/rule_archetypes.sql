-- Rule archetypes from the commit percentile and the review ratio, first matching rule wins.
WITH prof AS ({developer_profiles}), pct AS ({commit_percentile}),
j AS (SELECT prof.*, pct.p, prof.reviews_given / (prof.commits + 0.01) AS ratio FROM prof JOIN pct USING (developer)),
a AS (
    SELECT developer, p, ratio,
        CASE WHEN p >= 0.80 THEN 'Team Lead' WHEN p >= 0.55 THEN 'Code Committer' WHEN ratio >= 1.5 THEN 'PR Reviewer'
             WHEN prs_opened >= 0.5 AND p < 0.35 THEN 'Issue Tracker' ELSE 'Silent Stalker' END AS archetype
    FROM j
)
SELECT *, CAST(CASE archetype WHEN 'Team Lead' THEN 4 WHEN 'Code Committer' THEN 3 WHEN 'PR Reviewer' THEN 2
                              WHEN 'Issue Tracker' THEN 1 ELSE 0 END AS INTEGER) AS archetype_id
FROM a
