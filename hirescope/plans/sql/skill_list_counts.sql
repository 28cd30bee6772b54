-- Skill lists and their three counts, both feeds.
WITH p AS (
  SELECT 'india' AS source, posting_id, skills FROM india_postings
  UNION ALL
  SELECT 'global' AS source, posting_id, skills FROM global_postings
)
SELECT source, posting_id,
  string_split_regex(lower(coalesce(skills, '')), ',\s*') AS skills_list,
  CAST(CASE WHEN skills IS NULL THEN 1 ELSE greatest(1, len(list_filter(string_split(skills, ','),
    lambda x: regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''))) END AS INTEGER) AS skills_count,
  CAST(CASE WHEN skills IS NULL THEN 0 ELSE len(string_split(skills, ',')) END AS INTEGER) AS total_skills
FROM p
