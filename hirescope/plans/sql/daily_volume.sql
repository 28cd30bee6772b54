-- Organic posts per calendar day.
SELECT date_only, count(*) AS posts FROM social_posts WHERE is_promo = false GROUP BY date_only
