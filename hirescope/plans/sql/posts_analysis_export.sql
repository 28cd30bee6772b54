-- Every stored post with the engagement score (empty strings read back as NULL).
SELECT id_str, nullif(username, '') AS username, created_at, date_only, nullif(full_text, '') AS full_text,
  nullif(clean_text, '') AS clean_text, favorite_count, retweet_count, reply_count, sentiment_score,
  nullif(sentiment, '') AS sentiment, is_promo, (coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0)) AS engagement_score
FROM social_posts
