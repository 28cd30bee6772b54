-- Ten most demanded skills per title seniority level, with postings listing each.
WITH feeds AS (
  SELECT 'india' AS source, posting_id, title, company, location, skills FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, job_title AS title, company, location, skills FROM global_postings
), lv AS (
  SELECT source, posting_id, skills, CAST(CASE WHEN contains(t, 'senior') OR contains(t, 'sr.') OR contains(t, 'lead') OR contains(t, 'principal')
           OR contains(t, 'staff') OR contains(t, 'head') OR contains(t, 'director') OR contains(t, 'vp')
           OR contains(t, 'manager') OR contains(t, 'chief') THEN 3
         WHEN contains(t, 'junior') OR contains(t, 'jr.') OR contains(t, 'entry') OR contains(t, 'intern')
           OR contains(t, 'trainee') OR contains(t, 'fresher') OR contains(t, 'graduate') OR contains(t, 'associate') THEN 1
         ELSE 2 END AS INTEGER) AS level FROM (SELECT *, lower(coalesce(title, 'nan')) AS t FROM feeds)
), items AS (
  SELECT p.source, p.posting_id, p.level, u.skill FROM lv p,
  LATERAL (SELECT unnest(list_transform(string_split(lower(p.skills), ','), lambda x: regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))) AS skill) u
  WHERE u.skill <> ''
), c AS (
  SELECT level, skill, count(*) AS occurrences, count(DISTINCT (source, posting_id)) AS postings_with_skill
  FROM items GROUP BY level, skill
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY level ORDER BY occurrences DESC, skill) AS INTEGER) AS rank FROM c)
SELECT level, rank, skill, occurrences, postings_with_skill FROM r WHERE rank <= 10
