-- Organic posts with an id and mean sentiment score per day.
SELECT date_only, count(id_str) AS posts, avg(sentiment_score) AS avg_sentiment
FROM social_posts WHERE is_promo = false GROUP BY date_only
