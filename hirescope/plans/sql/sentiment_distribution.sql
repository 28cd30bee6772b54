-- Organic posts per sentiment label with each label's share.
WITH c AS (SELECT sentiment, count(*) AS posts FROM social_posts
           WHERE is_promo = false AND sentiment IS NOT NULL GROUP BY sentiment)
SELECT sentiment, posts, posts * 100.0 / sum(posts) OVER () AS pct FROM c
