-- Postings per trimmed, lower-cased location in each feed, with shares.
WITH feeds AS (
  SELECT 'india' AS source, posting_id, title, company, location, skills FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title AS title, company, location, skills FROM global_postings
), c AS (
  SELECT source, lower(regexp_replace(location, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS location, count(*) AS postings FROM feeds
  WHERE location IS NOT NULL AND regexp_replace(location, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' GROUP BY 1, 2
)
SELECT source, location, postings, round(postings * 100.0 / sum(postings) OVER (PARTITION BY source), 2) AS pct FROM c
