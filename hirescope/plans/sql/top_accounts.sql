-- Five accounts with the most summed organic engagement.
WITH t AS (SELECT username, sum((coalesce(CAST(favorite_count AS DOUBLE), 0) + 2 * coalesce(CAST(retweet_count AS DOUBLE), 0) + 1.5 * coalesce(CAST(reply_count AS DOUBLE), 0))) AS total_engagement FROM social_posts
           WHERE is_promo = false AND username IS NOT NULL GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY total_engagement DESC, username) AS INTEGER) AS rank, username, total_engagement
FROM t ORDER BY total_engagement DESC, username LIMIT 5
