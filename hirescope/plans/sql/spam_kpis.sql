-- Promo posts, distinct promo accounts and their engagement, truncated.
SELECT count(*) AS promo_posts, count(DISTINCT username) AS bot_accounts,
  CAST(coalesce(trunc(sum((coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0)))), 0) AS BIGINT) AS fake_engagement
FROM social_posts WHERE is_promo = true
