-- Years of experience from descriptions: first matching phrase wins, capped at 20, banded.
WITH m AS (
  SELECT posting_id, description AS d FROM global_postings
), y AS (
  SELECT posting_id,
    CASE
      WHEN regexp_matches(d, '(?i)(\d+)\s*\+\s*years?') THEN CAST(regexp_extract(d, '(?i)(\d+)\s*\+\s*years?', 1) AS DOUBLE)
      WHEN regexp_matches(d, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?') THEN
        (CAST(regexp_extract(d, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?', 1) AS DOUBLE)
         + CAST(regexp_extract(d, '(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?', 2) AS DOUBLE)) / 2.0
      WHEN regexp_matches(d, '(?i)(\d+)\s*years?\s*of\s*(?:related\s*)?exp') THEN CAST(regexp_extract(d, '(?i)(\d+)\s*years?\s*of\s*(?:related\s*)?exp', 1) AS DOUBLE)
      WHEN regexp_matches(d, '(?i)(?:minimum|at least)\s*(\d+)') THEN CAST(regexp_extract(d, '(?i)(?:minimum|at least)\s*(\d+)', 1) AS DOUBLE)
      WHEN regexp_matches(d, '(?i)(\d+)\s*yrs?\.?\b') THEN CAST(regexp_extract(d, '(?i)(\d+)\s*yrs?\.?\b', 1) AS DOUBLE)
    END AS years_raw
  FROM m
), c AS (
  SELECT posting_id, years_raw, CASE WHEN years_raw > 20 THEN 20.0 ELSE years_raw END AS years_capped FROM y
)
SELECT posting_id, years_raw, years_capped,
  CASE WHEN years_capped <= 2 THEN 'Entry-Level Analyst' WHEN years_capped >= 6 THEN 'Senior Leadership'
       WHEN years_capped IS NOT NULL THEN 'Mid-Level Specialist' END AS band
FROM c
