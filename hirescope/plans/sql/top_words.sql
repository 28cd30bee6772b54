-- Ten most frequent organic words without stop words.
WITH w AS (SELECT unnest(regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}')) AS word FROM social_posts WHERE is_promo = false AND clean_text IS NOT NULL),
c AS (SELECT word, count(*) AS frequency FROM w WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS rank, word, frequency
FROM c ORDER BY frequency DESC, word LIMIT 10
