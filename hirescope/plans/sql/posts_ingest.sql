-- Posts that pass the table's rules, with the engagement score.
SELECT *, (coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0)) AS engagement_score FROM social_posts
WHERE id_str IS NOT NULL AND regexp_full_match(id_str, '[0-9]+')
  AND created_at IS NOT NULL
  AND date_only IS NOT DISTINCT FROM CAST(created_at AS DATE)
  AND coalesce(favorite_count >= 0, true) AND coalesce(retweet_count >= 0, true) AND coalesce(reply_count >= 0, true)
  AND (sentiment IS NULL OR sentiment IN ('Positif', 'Negatif', 'Netral'))
  AND coalesce(sentiment_score BETWEEN -1 AND 1, true)
