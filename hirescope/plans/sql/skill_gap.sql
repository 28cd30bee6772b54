-- Demanded skills of each job family that a candidate has or lacks.
WITH demanded AS (SELECT category, list(skill ORDER BY rank) AS skills FROM {{top_skills_by_category}} GROUP BY category),
candidates AS (SELECT request_id, coalesce(list_filter([lower(regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) FOR x IN string_split(skills_text, ',')], lambda x: x <> ''), []) AS own FROM category_requests)
SELECT request_id, category, CAST(len(list_filter(skills, lambda s: list_contains(own, s))) AS INTEGER) AS covered,
  list_filter(skills, lambda s: NOT list_contains(own, s)) AS missing
FROM candidates, demanded
