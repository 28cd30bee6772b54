-- Lexicon scores: keywords of each lexicon found as substrings of the lower-cased skills.
WITH l AS (SELECT posting_id, lower(skills) AS s FROM india_postings)
SELECT posting_id,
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
    AS management_score
FROM l
