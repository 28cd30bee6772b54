-- Median India salary of the postings that list each skill, and its distance from the median of all.
WITH jobs AS (SELECT * FROM {{india_jobs_clean}}),
listed AS (
  SELECT salary_num, unnest(list_distinct(list_filter([lower(regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) FOR x IN string_split(skills, ',')], lambda x: x <> ''))) AS skill FROM jobs
)
SELECT skill, count(*) AS postings, round(median(salary_num), 4) AS median_lakhs,
  round(median(salary_num) - (SELECT median(salary_num) FROM jobs), 4) AS premium_lakhs
FROM listed GROUP BY skill
