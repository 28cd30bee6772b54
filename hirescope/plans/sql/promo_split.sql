-- Posts with a promo flag, labelled organic or promo.
SELECT id_str, CASE WHEN is_promo THEN 'promo' ELSE 'organic' END AS segment FROM social_posts WHERE is_promo IS NOT NULL
