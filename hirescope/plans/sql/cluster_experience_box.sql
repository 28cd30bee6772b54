-- Box-plot statistics of experience per cluster name.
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
), merged AS (SELECT * FROM jobs WHERE skills IS NOT NULL), rows_ AS (
  SELECT *, CAST(CASE WHEN source = 'india' AND salary_num < 12 THEN 0 WHEN source = 'india' THEN 1
                      WHEN experience_required < 7 THEN 2 ELSE 3 END AS INTEGER) AS cluster
  FROM merged WHERE salary_num IS NOT NULL
), means AS (SELECT cluster, avg(experience_required) AS mean_experience, avg(salary_num) AS mean_salary FROM rows_ GROUP BY cluster),
named AS (
  SELECT cluster, mean_experience, mean_salary,
    CASE WHEN rn = 1 THEN 'Entry-Level Analyst' WHEN rn = n THEN 'Senior Leadership'
         WHEN mean_salary = top THEN 'High-Pay Tech' ELSE 'Mid-Level Specialist' END AS cluster_label
  FROM (SELECT *, row_number() OVER (ORDER BY mean_experience, cluster) AS rn, count(*) OVER () AS n,
               max(mean_salary) OVER () AS top FROM means)
), labelled AS (SELECT r.*, named.cluster_label FROM rows_ r JOIN named USING (cluster)),
q AS (SELECT cluster_label, quantile_cont(experience_required, 0.25) AS q1, quantile_cont(experience_required, 0.5) AS median,
             quantile_cont(experience_required, 0.75) AS q3 FROM labelled GROUP BY 1),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.cluster_label, count(*) AS jobs, any_value(b.q1) AS q1, any_value(b.median) AS median, any_value(b.q3) AS q3,
  min(experience_required) FILTER (WHERE experience_required >= b.lo) AS lower_whisker,
  max(experience_required) FILTER (WHERE experience_required <= b.hi) AS upper_whisker,
  count(*) FILTER (WHERE experience_required < b.lo OR experience_required > b.hi) AS outliers
FROM labelled l JOIN b USING (cluster_label) GROUP BY l.cluster_label
