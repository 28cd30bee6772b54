-- India postings and median strict-lakh salary by location, job family and level, with all subtotals.
WITH rows AS (
  SELECT coalesce(nullif(lower(regexp_replace(location, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), ''), 'unknown') AS location,
    coalesce(category, 'unknown') AS category, level, salary_lakhs
  FROM india_postings
  JOIN {{title_category}} USING (posting_id)
  JOIN (SELECT posting_id, level FROM {{title_seniority}} WHERE source = 'india') USING (posting_id)
  JOIN (SELECT posting_id, salary_lakhs FROM {{india_salary_parse}}) USING (posting_id)
)
SELECT location, category, level, count(*) AS postings, count(salary_lakhs) AS paid_postings, median(salary_lakhs) AS median_lakhs
FROM rows GROUP BY CUBE (location, category, level)
