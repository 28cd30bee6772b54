-- Per-class precision, recall, F1 and support of the rule prediction, plus accuracy and averages.
WITH base AS (
  SELECT posting_id, lower(coalesce(title, 'nan')) AS t, lower(skills) AS s, skills,
    upper(regexp_replace(salary, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS u
  FROM india_postings
), c0 AS (
  SELECT *,
    regexp_replace(replace(u, 'L', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS l_txt,
    regexp_replace(replace(u, 'K', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k_txt,
    regexp_replace(u, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS plain_txt
  FROM base
), lab AS (
  SELECT posting_id,
  CASE
    WHEN contains(t, 'data scientist') OR contains(t, 'data analyst') OR contains(t, 'data engineer')
      OR contains(t, 'data architect') OR contains(t, 'machine learning') OR contains(t, 'ml engineer')
      OR contains(t, 'ai engineer') OR contains(t, 'nlp') OR contains(t, 'deep learning')
      OR contains(t, 'analytics') OR contains(t, 'statistician') OR contains(t, 'bi analyst')
      OR contains(t, 'business intelligence') OR contains(t, 'data science') OR contains(t, 'data mining')
      OR contains(t, 'research analyst') OR contains(t, 'quantitative') THEN 'Data'
    WHEN contains(t, 'software engineer') OR contains(t, 'developer') OR contains(t, 'programmer')
      OR contains(t, 'devops') OR contains(t, 'cloud engineer') OR contains(t, 'backend')
      OR contains(t, 'frontend') OR contains(t, 'full stack') OR contains(t, 'android') OR contains(t, 'ios')
      OR contains(t, 'java') OR contains(t, 'python developer') OR contains(t, 'php') OR contains(t, 'flutter')
      OR contains(t, 'react') OR contains(t, 'nodejs') OR contains(t, 'sqa') OR contains(t, 'qa engineer')
      OR contains(t, 'test engineer') OR contains(t, 'system engineer') OR contains(t, 'network engineer')
      OR contains(t, 'infrastructure') OR contains(t, 'site reliability') OR contains(t, 'embedded')
      OR contains(t, 'firmware') OR contains(t, 'hardware') OR contains(t, 'architect')
      OR contains(t, 'solution architect') OR contains(t, 'security engineer') OR contains(t, 'cyber')
      OR contains(t, 'database administrator') OR contains(t, 'dba') THEN 'Engineering'
    WHEN contains(t, 'manager') OR contains(t, 'management') OR contains(t, 'director') OR contains(t, 'vp ')
      OR contains(t, 'vice president') OR contains(t, 'head of') OR contains(t, 'chief') OR contains(t, 'cto')
      OR contains(t, 'ceo') OR contains(t, 'cfo') OR contains(t, 'lead') OR contains(t, 'supervisor')
      OR contains(t, 'executive') OR contains(t, 'president') OR contains(t, 'operations')
      OR contains(t, 'product manager') OR contains(t, 'project manager') OR contains(t, 'program manager')
      OR contains(t, 'hr manager') OR contains(t, 'talent') OR contains(t, 'recruiter')
      OR contains(t, 'account manager') OR contains(t, 'sales manager') OR contains(t, 'marketing manager')
      OR contains(t, 'business analyst') OR contains(t, 'consultant') OR contains(t, 'strategy')
      OR contains(t, 'admin') THEN 'Management'
  END AS category,
    CAST(coalesce(
    CAST(contains(s, 'python') AS INT) + CAST(contains(s, 'sql') AS INT) + CAST(contains(s, 'machine learning') AS INT)
    + CAST(contains(s, 'deep learning') AS INT) + CAST(contains(s, 'tableau') AS INT) + CAST(contains(s, 'power bi') AS INT)
    + CAST(contains(s, 'pandas') AS INT) + CAST(contains(s, 'numpy') AS INT) + CAST(contains(s, 'statistics') AS INT)
    + CAST(contains(s, 'data visualization') AS INT) + CAST(contains(s, 'spark') AS INT) + CAST(contains(s, 'hadoop') AS INT)
    + CAST(contains(s, 'tensorflow') AS INT) + CAST(contains(s, 'keras') AS INT) + CAST(contains(s, 'r ') AS INT)
    + CAST(contains(s, 'matplotlib') AS INT) + CAST(contains(s, 'data analysis') AS INT) + CAST(contains(s, 'scikit') AS INT)
    + CAST(contains(s, 'nlp') AS INT) + CAST(contains(s, 'data mining') AS INT) + CAST(contains(s, 'azure ml') AS INT), 0) AS INTEGER)
    AS data_score,
  CAST(coalesce(
    CAST(contains(s, 'java') AS INT) + CAST(contains(s, 'javascript') AS INT) + CAST(contains(s, 'react') AS INT)
    + CAST(contains(s, 'nodejs') AS INT) + CAST(contains(s, 'angular') AS INT) + CAST(contains(s, 'html') AS INT)
    + CAST(contains(s, 'css') AS INT) + CAST(contains(s, 'aws') AS INT) + CAST(contains(s, 'azure') AS INT)
    + CAST(contains(s, 'gcp') AS INT) + CAST(contains(s, 'docker') AS INT) + CAST(contains(s, 'kubernetes') AS INT)
    + CAST(contains(s, 'devops') AS INT) + CAST(contains(s, 'git') AS INT) + CAST(contains(s, 'spring') AS INT)
    + CAST(contains(s, 'microservices') AS INT) + CAST(contains(s, 'rest api') AS INT) + CAST(contains(s, 'mongodb') AS INT)
    + CAST(contains(s, 'mysql') AS INT) + CAST(contains(s, 'postgresql') AS INT) + CAST(contains(s, 'c++') AS INT)
    + CAST(contains(s, 'flutter') AS INT) + CAST(contains(s, 'android') AS INT) + CAST(contains(s, 'ios') AS INT)
    + CAST(contains(s, 'algorithms') AS INT) + CAST(contains(s, 'data structures') AS INT) + CAST(contains(s, 'linux') AS INT)
    + CAST(contains(s, 'networking') AS INT) + CAST(contains(s, 'cloud') AS INT) + CAST(contains(s, 'ci/cd') AS INT)
    + CAST(contains(s, 'terraform') AS INT) + CAST(contains(s, 'selenium') AS INT), 0) AS INTEGER)
    AS engineering_score,
  CAST(coalesce(
    CAST(contains(s, 'communication') AS INT) + CAST(contains(s, 'leadership') AS INT)
    + CAST(contains(s, 'project management') AS INT) + CAST(contains(s, 'excel') AS INT)
    + CAST(contains(s, 'teamwork') AS INT) + CAST(contains(s, 'problem solving') AS INT)
    + CAST(contains(s, 'negotiation') AS INT) + CAST(contains(s, 'sales') AS INT) + CAST(contains(s, 'recruitment') AS INT)
    + CAST(contains(s, 'hr management') AS INT) + CAST(contains(s, 'stakeholder') AS INT) + CAST(contains(s, 'agile') AS INT)
    + CAST(contains(s, 'scrum') AS INT) + CAST(contains(s, 'budgeting') AS INT) + CAST(contains(s, 'strategic planning') AS INT)
    + CAST(contains(s, 'business development') AS INT) + CAST(contains(s, 'client management') AS INT)
    + CAST(contains(s, 'presentations') AS INT) + CAST(contains(s, 'team management') AS INT)
    + CAST(contains(s, 'process improvement') AS INT) + CAST(contains(s, 'crm') AS INT), 0) AS INTEGER)
    AS management_score,
    CAST(CASE WHEN skills IS NULL THEN 0 ELSE len(string_split(skills, ',')) END AS INTEGER) AS total_skills,
  CASE
    WHEN contains(u, 'L') THEN CASE WHEN regexp_full_match(l_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(l_txt AS DOUBLE) * 100000.0 END
    WHEN contains(u, 'K') THEN CASE WHEN regexp_full_match(k_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(k_txt AS DOUBLE) * 1000.0 END
    ELSE CASE WHEN regexp_full_match(plain_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(plain_txt AS DOUBLE) END
  END AS salary_raw
  FROM c0
), feats AS (
  SELECT posting_id, category,
    CAST(list_position(['Data', 'Engineering', 'Management'], category) - 1 AS INTEGER) AS category_code,
    data_score, engineering_score, management_score, total_skills,
    coalesce(salary_raw, (SELECT median(salary_raw) FROM lab WHERE category IS NOT NULL)) AS salary_num
  FROM lab WHERE category IS NOT NULL
), grid AS (SELECT a.c AS actual, p.c AS predicted FROM (VALUES ('Data'), ('Engineering'), ('Management')) a(c),
                 (VALUES ('Data'), ('Engineering'), ('Management')) p(c)),
counts AS (SELECT category AS actual, CASE WHEN data_score >= engineering_score AND data_score >= management_score THEN 'Data'
       WHEN engineering_score >= management_score THEN 'Engineering' ELSE 'Management' END AS predicted, count(*) AS n FROM feats GROUP BY 1, 2),
conf AS (SELECT g.actual, g.predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM grid g LEFT JOIN counts c USING (actual, predicted)),
per AS (
  SELECT c AS label,
    coalesce((SELECT sum(rows) FROM conf WHERE actual = c AND predicted = c) * 1.0 / nullif((SELECT sum(rows) FROM conf WHERE predicted = c), 0), 0.0) AS precision,
    coalesce((SELECT sum(rows) FROM conf WHERE actual = c AND predicted = c) * 1.0 / nullif((SELECT sum(rows) FROM conf WHERE actual = c), 0), 0.0) AS recall,
    (SELECT sum(rows) FROM conf WHERE actual = c) AS support
  FROM (VALUES ('Data'), ('Engineering'), ('Management')) v(c)
), per_f AS (
  SELECT label, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
    CAST(support AS BIGINT) AS support FROM per
), tot AS (SELECT sum(rows) AS n, sum(rows) FILTER (WHERE actual = predicted) AS ok FROM conf)
SELECT * FROM per_f
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(ok * 1.0 / nullif(n, 0), 0.0), CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT CAST(n AS BIGINT) FROM tot) FROM per_f
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0),
  (SELECT CAST(n AS BIGINT) FROM tot) FROM per_f
