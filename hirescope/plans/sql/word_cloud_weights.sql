-- Word weights of the positive, negative and promo word clouds.
WITH g AS (
  SELECT 'positive' AS word_group, clean_text AS text FROM social_posts WHERE is_promo = false AND sentiment = 'Positif'
  UNION ALL
  SELECT 'negative', clean_text FROM social_posts WHERE is_promo = false AND sentiment = 'Negatif'
  UNION ALL
  SELECT 'promo', full_text FROM social_posts WHERE is_promo = true
), w AS (SELECT word_group, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS word FROM g WHERE text IS NOT NULL),
c AS (SELECT word_group, word, count(*) AS count FROM w
      WHERE NOT regexp_full_match(word, '[0-9]+') AND word NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY word_group ORDER BY count DESC, word) AS rn FROM c)
SELECT word_group, word, count, count * 1.0 / max(count) OVER (PARTITION BY word_group) AS weight FROM r WHERE rn <= 200
