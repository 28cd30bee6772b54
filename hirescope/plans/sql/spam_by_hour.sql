-- Promo posts per hour of day.
SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS posts FROM social_posts WHERE is_promo = true GROUP BY 1
