-- Ten companies with most postings per feed, with their share.
WITH feeds AS (
  SELECT 'india' AS source, posting_id, title, company, location, skills FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title AS title, company, location, skills FROM global_postings
), c AS (
  SELECT source, regexp_replace(company, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS company, count(*) AS postings FROM feeds
  WHERE company IS NOT NULL AND regexp_replace(company, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> '' GROUP BY 1, 2
), r AS (
  SELECT *, round(postings * 100.0 / sum(postings) OVER (PARTITION BY source), 2) AS share_pct,
    CAST(row_number() OVER (PARTITION BY source ORDER BY postings DESC, company) AS INTEGER) AS rank FROM c
)
SELECT source, rank, company, postings, share_pct FROM r WHERE rank <= 10
