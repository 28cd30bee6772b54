-- India postings per title-derived job family, with each family's share.
WITH l AS (SELECT lower(coalesce(title, 'nan')) AS t FROM india_postings),
cat AS (SELECT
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
  END AS category FROM l),
c AS (SELECT category, count(*) AS postings FROM cat WHERE category IS NOT NULL GROUP BY category)
SELECT category, postings, round(postings * 100.0 / sum(postings) OVER (), 2) AS pct FROM c
