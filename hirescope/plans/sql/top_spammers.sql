-- Ten accounts with the most promotional posts.
WITH t AS (SELECT username, count(*) AS posts FROM social_posts WHERE is_promo = true AND username IS NOT NULL GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, username) AS INTEGER) AS rank, username, posts
FROM t ORDER BY posts DESC, username LIMIT 10
