-- Engagement score of every stored post.
SELECT id_str, is_promo, (coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0)) AS engagement_score FROM social_posts
