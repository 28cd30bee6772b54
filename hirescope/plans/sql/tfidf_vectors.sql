-- L2-normalised TF-IDF weights of organic posts over the 500 most frequent kept terms.
WITH docs AS (
  SELECT row_number() OVER () AS doc_key, id_str, regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}') AS toks
  FROM social_posts WHERE is_promo = false AND clean_text IS NOT NULL
), terms AS (
  SELECT doc_key, unnest(toks) AS term FROM docs
  UNION ALL
  SELECT doc_key, toks[i] || ' ' || toks[i + 1] FROM docs, range(1, len(toks)) r(i)
), tf AS (SELECT doc_key, term, count(*) AS tf FROM terms GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM docs),
stats AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (
  SELECT term, df, ln((1.0 + (SELECT n FROM n)) / (1.0 + df)) + 1.0 AS idf FROM stats
  WHERE df >= 3 AND df <= 0.25 * (SELECT n FROM n) ORDER BY total DESC, term LIMIT 500
), w AS (SELECT tf.doc_key, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (term)),
weights AS (SELECT doc_key, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_key)) AS weight FROM w)
SELECT d.id_str, weights.term, weights.weight FROM weights JOIN docs d USING (doc_key)
