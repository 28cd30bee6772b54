-- India feed in the jobs shape: strict-lakh salary, title level, rows with a readable salary.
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
