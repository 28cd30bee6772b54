-- Organic posts with time, engagement, sentiment, author and a 100-character preview.
SELECT id_str, created_at, (coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0)) AS engagement_score, sentiment, username,
  substring(full_text, 1, 100) || '...' AS short_text
FROM social_posts WHERE is_promo = false
