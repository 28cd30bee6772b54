-- Salary model features and target after the 99th-percentile trim; codes fixed before the trim.
WITH jobs AS (
  SELECT 'india' AS source, posting_id, job_title, skills, salary_num, experience_required FROM (
WITH c AS (
  SELECT posting_id, title, skills,
    regexp_replace(translate(upper(regexp_replace(salary, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), 'L,', ''),
                   '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS st,
    lower(coalesce(title, 'nan')) AS t
  FROM india_postings
), p AS (
  SELECT posting_id, title, skills,
    CASE WHEN regexp_full_match(st, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(st AS DOUBLE) END AS salary_num,
    CASE WHEN contains(t, 'senior') OR contains(t, 'sr.') OR contains(t, 'lead') OR contains(t, 'principal')
           OR contains(t, 'staff') OR contains(t, 'head') OR contains(t, 'director') OR contains(t, 'vp')
           OR contains(t, 'manager') OR contains(t, 'chief') THEN 3.0
         WHEN contains(t, 'junior') OR contains(t, 'jr.') OR contains(t, 'entry') OR contains(t, 'intern')
           OR contains(t, 'trainee') OR contains(t, 'fresher') OR contains(t, 'graduate') OR contains(t, 'associate') THEN 1.0
         ELSE 2.0 END AS experience_required
  FROM c
)
SELECT posting_id, title AS job_title, skills, salary_num, experience_required, 'india' AS source
FROM p WHERE salary_num IS NOT NULL
  ) i
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title, skills, salary_num, experience_required FROM (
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
  ) g
), merged AS (SELECT * FROM jobs WHERE skills IS NOT NULL), conf_rows AS (
  SELECT source, posting_id, salary_num,
    CAST(CASE WHEN skills IS NULL THEN 1 ELSE greatest(1, len(list_filter(string_split(skills, ','),
      lambda x: regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''))) END AS INTEGER) AS skills_count,
    least(greatest(coalesce(experience_required, 3.0), 0.0), 20.0) AS experience_required
  FROM merged WHERE salary_num IS NOT NULL
), banded AS (
  SELECT *, CASE WHEN experience_required <= 2 THEN 'Entry-Level Analyst' WHEN experience_required >= 6 THEN 'Senior Leadership'
                 ELSE 'Mid-Level Specialist' END AS job_category FROM conf_rows
),
enc AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY source) - 1 AS INTEGER) AS location_enc,
    CAST(dense_rank() OVER (ORDER BY job_category) - 1 AS INTEGER) AS job_category_enc FROM banded
)
SELECT source, posting_id, experience_required, skills_count, location_enc, job_category, job_category_enc, salary_num
FROM enc WHERE salary_num <= (SELECT quantile_cont(salary_num, 0.99) FROM enc)
