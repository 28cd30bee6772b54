-- Five most demanded skills per trimmed, lower-cased location of both raw feeds.
WITH feeds AS (
  SELECT 'india' AS source, posting_id, title, company, location, skills FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title AS title, company, location, skills FROM global_postings
), loc AS (
  SELECT lower(regexp_replace(location, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS location, skills FROM feeds
), items AS (
  SELECT p.location, u.skill FROM (SELECT * FROM loc WHERE location IS NOT NULL AND location <> '') p,
  LATERAL (SELECT unnest(list_transform(string_split(lower(p.skills), ','), lambda x: regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))) AS skill) u
  WHERE u.skill <> ''
), c AS (SELECT location, skill, count(*) AS occurrences FROM items GROUP BY location, skill),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY occurrences DESC, skill) AS INTEGER) AS rank FROM c)
SELECT location, rank, skill, occurrences FROM r WHERE rank <= 5
