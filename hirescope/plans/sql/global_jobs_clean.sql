-- Global feed in the jobs shape: capped description years, median-filled; skill count as salary.
WITH y AS (
  SELECT posting_id, job_title, skills, skill_count,
    CASE
      WHEN regexp_matches(description, '(?i)(\d+)\s*\+\s*years?') THEN CAST(regexp_extract(description, '(?i)(\d+)\s*\+\s*years?', 1) AS DOUBLE)
      WHEN regexp_matches(description, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?') THEN
        (CAST(regexp_extract(description, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?', 1) AS DOUBLE)
         + CAST(regexp_extract(description, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?', 2) AS DOUBLE)) / 2.0
      WHEN regexp_matches(description, '(?i)(\d+)\s*years?\s*of\s*(?:related\s*)?exp') THEN CAST(regexp_extract(description, '(?i)(\d+)\s*years?\s*of\s*(?:related\s*)?exp', 1) AS DOUBLE)
      WHEN regexp_matches(description, '(?i)(?:minimum|at least)\s*(\d+)') THEN CAST(regexp_extract(description, '(?i)(?:minimum|at least)\s*(\d+)', 1) AS DOUBLE)
      WHEN regexp_matches(description, '(?i)(\d+)\s*yrs?\.?\b') THEN CAST(regexp_extract(description, '(?i)(\d+)\s*yrs?\.?\b', 1) AS DOUBLE)
    END AS years_raw
  FROM global_postings
), c AS (
  SELECT *, CASE WHEN years_raw > 20 THEN 20.0 ELSE years_raw END AS years_capped FROM y
)
SELECT posting_id, job_title, skills, CAST(skill_count AS DOUBLE) AS salary_num,
  coalesce(years_capped, (SELECT median(years_capped) FROM c)) AS experience_required,
  'global' AS source
FROM c
