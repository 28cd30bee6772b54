-- Every figure of the dashboard's panels, one a row.
SELECT 'post_kpis' AS panel, 'all' AS item, unnest(['organic_posts', 'negative_pct', 'avg_engagement', 'promo_posts']) AS measure, unnest([CAST(organic_posts AS DOUBLE), CAST(negative_pct AS DOUBLE), CAST(avg_engagement AS DOUBLE), CAST(promo_posts AS DOUBLE)]) AS value FROM {{post_kpis}}
UNION ALL
SELECT 'daily_sentiment' AS panel, CAST(date_only AS VARCHAR) AS item, unnest(['posts', 'avg_sentiment']) AS measure, unnest([CAST(posts AS DOUBLE), CAST(avg_sentiment AS DOUBLE)]) AS value FROM {{daily_sentiment}}
UNION ALL
SELECT 'sentiment_distribution' AS panel, sentiment AS item, unnest(['posts', 'pct']) AS measure, unnest([CAST(posts AS DOUBLE), CAST(pct AS DOUBLE)]) AS value FROM {{sentiment_distribution}}
UNION ALL
SELECT 'top_words' AS panel, word AS item, unnest(['rank', 'frequency']) AS measure, unnest([CAST(rank AS DOUBLE), CAST(frequency AS DOUBLE)]) AS value FROM {{top_words}}
UNION ALL
SELECT 'top_accounts' AS panel, username AS item, unnest(['rank', 'total_engagement']) AS measure, unnest([CAST(rank AS DOUBLE), CAST(total_engagement AS DOUBLE)]) AS value FROM {{top_accounts}}
UNION ALL
SELECT 'top_spammers' AS panel, username AS item, unnest(['rank', 'posts']) AS measure, unnest([CAST(rank AS DOUBLE), CAST(posts AS DOUBLE)]) AS value FROM {{top_spammers}}
UNION ALL
SELECT 'spam_kpis' AS panel, 'all' AS item, unnest(['promo_posts', 'bot_accounts', 'fake_engagement']) AS measure, unnest([CAST(promo_posts AS DOUBLE), CAST(bot_accounts AS DOUBLE), CAST(fake_engagement AS DOUBLE)]) AS value FROM {{spam_kpis}}
UNION ALL
SELECT 'spam_by_hour' AS panel, CAST(hour AS VARCHAR) AS item, unnest(['posts']) AS measure, unnest([CAST(posts AS DOUBLE)]) AS value FROM {{spam_by_hour}}
