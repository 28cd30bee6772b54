-- Seniority level and years figure from title keywords, both feeds.
WITH titles AS (
  SELECT 'india' AS source, posting_id, title FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title AS title FROM global_postings
), l AS (
  SELECT *, lower(coalesce(title, 'nan')) AS t FROM titles
), f AS (
  SELECT *,
    (contains(t, 'senior') OR contains(t, 'sr.') OR contains(t, 'lead') OR contains(t, 'principal')
     OR contains(t, 'staff') OR contains(t, 'head') OR contains(t, 'director') OR contains(t, 'vp')
     OR contains(t, 'manager') OR contains(t, 'chief')) AS is_senior,
    (contains(t, 'junior') OR contains(t, 'jr.') OR contains(t, 'entry') OR contains(t, 'intern')
     OR contains(t, 'trainee') OR contains(t, 'fresher') OR contains(t, 'graduate') OR contains(t, 'associate')) AS is_entry
  FROM l
)
SELECT source, posting_id, title,
  CAST(CASE WHEN is_senior THEN 3 WHEN is_entry THEN 1 ELSE 2 END AS INTEGER) AS level,
  CASE WHEN is_senior THEN 7.0 WHEN is_entry THEN 1.0 ELSE 3.0 END AS years
FROM f
