-- Posts, promotion share, active hours and median interval of each account; copies count once.
WITH posts AS (SELECT DISTINCT ON (id_str) id_str, username, created_at, is_promo FROM social_posts),
gaps AS (
  SELECT username, is_promo, created_at,
    epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY username ORDER BY created_at) AS gap
  FROM posts WHERE username IS NOT NULL
)
SELECT username, count(*) AS posts, count(*) FILTER (is_promo) / nullif(count(is_promo), 0) * 100 AS promo_pct,
  CAST(count(DISTINCT hour(created_at)) AS INTEGER) AS active_hours, median(gap) / 1e6 AS median_gap_seconds
FROM gaps GROUP BY username
