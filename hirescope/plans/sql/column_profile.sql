-- Rows, filled and missing counts, coverage and range of every column of both raw feeds.
  SELECT 'india_postings' AS table_name, 'posting_id' AS column_name, count(*) AS rows, count(posting_id) AS non_null,
    count(*) - count(posting_id) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(posting_id) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(posting_id) AS VARCHAR) AS min_value, CAST(max(posting_id) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'india_postings' AS table_name, 'title' AS column_name, count(*) AS rows, count(title) AS non_null,
    count(*) - count(title) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(title) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(title) AS VARCHAR) AS min_value, CAST(max(title) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'india_postings' AS table_name, 'company' AS column_name, count(*) AS rows, count(company) AS non_null,
    count(*) - count(company) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(company) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(company) AS VARCHAR) AS min_value, CAST(max(company) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'india_postings' AS table_name, 'location' AS column_name, count(*) AS rows, count(location) AS non_null,
    count(*) - count(location) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(location) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(location) AS VARCHAR) AS min_value, CAST(max(location) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'india_postings' AS table_name, 'skills' AS column_name, count(*) AS rows, count(skills) AS non_null,
    count(*) - count(skills) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(skills) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(skills) AS VARCHAR) AS min_value, CAST(max(skills) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'india_postings' AS table_name, 'salary' AS column_name, count(*) AS rows, count(salary) AS non_null,
    count(*) - count(salary) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(salary) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(salary) AS VARCHAR) AS min_value, CAST(max(salary) AS VARCHAR) AS max_value
  FROM india_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'posting_id' AS column_name, count(*) AS rows, count(posting_id) AS non_null,
    count(*) - count(posting_id) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(posting_id) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(posting_id) AS VARCHAR) AS min_value, CAST(max(posting_id) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'job_title' AS column_name, count(*) AS rows, count(job_title) AS non_null,
    count(*) - count(job_title) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(job_title) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(job_title) AS VARCHAR) AS min_value, CAST(max(job_title) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'company' AS column_name, count(*) AS rows, count(company) AS non_null,
    count(*) - count(company) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(company) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(company) AS VARCHAR) AS min_value, CAST(max(company) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'location' AS column_name, count(*) AS rows, count(location) AS non_null,
    count(*) - count(location) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(location) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(location) AS VARCHAR) AS min_value, CAST(max(location) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'description' AS column_name, count(*) AS rows, count(description) AS non_null,
    count(*) - count(description) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(description) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(description) AS VARCHAR) AS min_value, CAST(max(description) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'skills' AS column_name, count(*) AS rows, count(skills) AS non_null,
    count(*) - count(skills) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(skills) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(skills) AS VARCHAR) AS min_value, CAST(max(skills) AS VARCHAR) AS max_value
  FROM global_postings
  UNION ALL
  SELECT 'global_postings' AS table_name, 'skill_count' AS column_name, count(*) AS rows, count(skill_count) AS non_null,
    count(*) - count(skill_count) AS nulls,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(skill_count) * 100.0 / count(*), 2) END AS coverage_pct,
    CAST(min(skill_count) AS VARCHAR) AS min_value, CAST(max(skill_count) AS VARCHAR) AS max_value
  FROM global_postings
