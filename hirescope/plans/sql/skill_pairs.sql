-- Skills listed together, with shares of either skill's postings and lift.
WITH jobs AS (SELECT source, posting_id, list_distinct(list_filter([lower(regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) FOR x IN string_split(skills, ',')], lambda x: x <> '')) AS own FROM {{jobs_merge}}),
listed AS (SELECT source, posting_id, unnest(own) AS skill FROM jobs),
single AS (SELECT skill, count(*) AS n FROM listed GROUP BY skill),
pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n
  FROM listed a JOIN listed b ON a.source = b.source AND a.posting_id = b.posting_id AND a.skill < b.skill
  GROUP BY 1, 2
)
SELECT skill_a, skill_b, pairs.n AS postings, pairs.n / a.n * 100 AS pct_of_a, pairs.n / b.n * 100 AS pct_of_b,
  pairs.n * (SELECT count(*) FROM jobs) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.skill = skill_a JOIN single b ON b.skill = skill_b
