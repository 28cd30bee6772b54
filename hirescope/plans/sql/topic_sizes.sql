-- Documents per stand-in topic (post id modulo 4) with display labels.
WITH d AS (SELECT CAST(CAST(id_str AS HUGEINT) % 4 AS INTEGER) AS topic FROM social_posts
           WHERE is_promo = false AND clean_text IS NOT NULL)
SELECT topic, 'Topik ' || CAST(topic + 1 AS VARCHAR) AS topic_label, count(*) AS posts FROM d GROUP BY topic
