-- Organic count, negative share, mean organic engagement and promo count.
SELECT count(*) FILTER (WHERE is_promo = false) AS organic_posts,
  coalesce(count(*) FILTER (WHERE is_promo = false AND sentiment = 'Negatif') * 100.0
           / nullif(count(*) FILTER (WHERE is_promo = false), 0), 0.0) AS negative_pct,
  avg((coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0))) FILTER (WHERE is_promo = false) AS avg_engagement,
  count(*) FILTER (WHERE is_promo = true) AS promo_posts
FROM social_posts
