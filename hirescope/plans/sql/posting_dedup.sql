-- One representative (smallest id) per distinct posting content, with the number of copies.
SELECT 'india' AS source, min(posting_id) AS posting_id, count(*) AS copies
FROM india_postings GROUP BY title, company, location, skills, salary
UNION ALL
SELECT 'global' AS source, min(posting_id) AS posting_id, count(*) AS copies
FROM global_postings GROUP BY job_title, company, location, description, skills, skill_count
