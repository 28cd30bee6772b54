-- Salary text read three ways: strict lakhs, loose lakhs, rupees with L/K units.
WITH t AS (
  SELECT posting_id, salary,
    upper(regexp_replace(salary, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS u
  FROM india_postings
), c AS (
  SELECT posting_id, salary, u,
    regexp_replace(translate(u, 'L,', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS strict_txt,
    regexp_replace(translate(u, 'L₹, ', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS loose_txt,
    regexp_replace(replace(u, 'L', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS l_txt,
    regexp_replace(replace(u, 'K', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS k_txt,
    regexp_replace(u, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS plain_txt
  FROM t
)
SELECT posting_id, salary,
  CASE WHEN regexp_full_match(strict_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(strict_txt AS DOUBLE) END AS salary_lakhs,
  CASE WHEN regexp_full_match(loose_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(loose_txt AS DOUBLE) END AS salary_lakhs_loose,
  CASE
    WHEN contains(u, 'L') THEN CASE WHEN regexp_full_match(l_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(l_txt AS DOUBLE) * 100000.0 END
    WHEN contains(u, 'K') THEN CASE WHEN regexp_full_match(k_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(k_txt AS DOUBLE) * 1000.0 END
    ELSE CASE WHEN regexp_full_match(plain_txt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(plain_txt AS DOUBLE) END
  END AS salary_rupees
FROM c
