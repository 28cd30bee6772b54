"""Social-post dashboard reports: KPIs, trends, rankings, words and topics.

Organic posts have ``is_promo`` false and promotional posts true; a NULL flag
is neither.  Stored rows count as they are, exact repeats included.  Where a
report breaks ties by *stored order* it uses the scan's file position
(``tables.with_stored_order``), which does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.posts import engagement_score, is_organic, is_promo, short_text, wall_micros
from ..operators import profiling, text
from ..operators.gaps import gaps_between
from ..operators.io import write_parquet
from ..operators.quantiles import group_quantiles
from ..operators.skills import top_k_per_group
from ..session import cut_lineage, new_work_path, spread
from ..sources import tables
from ..sources.tables import ORDER_COL


def _posts(spark: SparkSession, base_dir: str, stored_order: bool = False) -> DataFrame:
    return tables.social_posts(spark, base_dir, stored_order)


def scored_posts(spark: SparkSession, base_dir: str, stored_order: bool = False) -> DataFrame:
    """Posts with ``engagement_score``."""
    return _posts(spark, base_dir, stored_order).withColumn("engagement_score", engagement_score())


def post_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement score of every stored post."""
    return scored_posts(spark, base_dir).select("id_str", "is_promo", "engagement_score")


def engagement_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic posts with time, engagement, sentiment, author and a preview."""
    posts = scored_posts(spark, base_dir).where(is_organic())
    return posts.select(
        "id_str", "created_at", "engagement_score", "sentiment", "username",
        short_text("full_text").alias("short_text"),
    )


def split_promo(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(organic, promo) views of ``posts``; a NULL flag lands in neither."""
    return posts.where(is_organic()), posts.where(is_promo())


def promo_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic and promotional posts, written as two tables in one pass.

    The write is partitioned by segment, so one job produces both tables
    (``segment=organic`` and ``segment=promo``); posts with a NULL flag are in
    neither.
    """
    posts = scored_posts(spark, base_dir).where(F.col("is_promo").isNotNull())
    posts = posts.withColumn("segment", F.when(F.col("is_promo"), F.lit("promo")).otherwise(F.lit("organic")))
    path = new_work_path(spark, "posts_by_segment")
    posts.write.partitionBy("segment").parquet(path)
    back = spark.read.schema(posts.schema).parquet(path)
    return back.select("id_str", "segment")


def post_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic count, negative share, mean organic engagement, promo count."""
    posts = scored_posts(spark, base_dir)
    org = is_organic()
    organic = F.count_if(org)
    return posts.agg(
        organic.alias("organic_posts"),
        F.coalesce(
            F.try_divide(F.count_if(org & (F.col("sentiment") == "Negatif")) * 100.0, organic),
            F.lit(0.0),
        ).alias("negative_pct"),
        F.avg(F.when(org, F.col("engagement_score"))).alias("avg_engagement"),
        F.count_if(is_promo()).alias("promo_posts"),
    )


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic posts per calendar day (days without posts are absent)."""
    posts = _posts(spark, base_dir).where(is_organic())
    return posts.groupBy("date_only").agg(F.count(F.lit(1)).alias("posts"))


def daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic posts with an id and mean sentiment score, per day."""
    posts = _posts(spark, base_dir).where(is_organic())
    return posts.groupBy("date_only").agg(
        F.count("id_str").alias("posts"), F.avg("sentiment_score").alias("avg_sentiment")
    )


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic posts per sentiment label with each label's share (unrounded)."""
    posts = _posts(spark, base_dir).where(is_organic())
    return profiling.value_distribution(posts, "sentiment", count_name="posts", digits=None)


def spam_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promo posts, distinct promo accounts and their engagement (truncated)."""
    promo = scored_posts(spark, base_dir).where(is_promo())
    return promo.agg(
        F.count(F.lit(1)).alias("promo_posts"),
        F.count_distinct("username").alias("bot_accounts"),
        F.coalesce(F.sum("engagement_score").cast("long"), F.lit(0).cast("long")).alias("fake_engagement"),
    )


def spam_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promo posts per hour of day of ``created_at``."""
    promo = _posts(spark, base_dir).where(is_promo())
    return promo.groupBy(F.hour("created_at").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


def distinct_spam_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct promo accounts per day, plus one row for the whole period.

    Each day's accounts go into a HyperLogLog sketch (lgK 14, about 0.8%
    standard error; small counts are kept exactly in the sketch's list and
    set modes).  The period total is the union of the daily sketches, so the
    posts are scanned once and nothing grows with the number of accounts.
    """
    promo = _posts(spark, base_dir).where(is_promo() & F.col("username").isNotNull())
    daily = promo.groupBy("date_only").agg(F.hll_sketch_agg("username", 14).alias("sk"))
    per_day = daily.select("date_only", F.hll_sketch_estimate("sk").alias("accounts_estimate"))
    total = daily.agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit(None).cast("date").alias("date_only"), F.hll_sketch_estimate("sk").alias("accounts_estimate")
    )
    return per_day.unionByName(total)


_TOP_POST_COLUMNS = (
    "id_str", "username", "date_only", "full_text", "favorite_count", "retweet_count",
    "reply_count", "engagement_score",
)


def top_posts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` organic rows with most engagement; ties go to the row stored first."""
    posts = scored_posts(spark, base_dir, stored_order=True).where(is_organic())
    order = [F.desc("engagement_score"), F.asc(ORDER_COL)]
    top = posts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *_TOP_POST_COLUMNS)


def top_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single most engaging organic row (first stored on a tie)."""
    return top_posts(spark, base_dir, 1).select(*_TOP_POST_COLUMNS)


def top_accounts(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Accounts with the most summed organic engagement."""
    posts = scored_posts(spark, base_dir).where(is_organic() & F.col("username").isNotNull())
    totals = posts.groupBy("username").agg(F.sum("engagement_score").alias("total_engagement"))
    order = [F.desc("total_engagement"), F.asc("username")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "username", "total_engagement")


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each account posts, how much of it is promotion, in how many hours of the day and at what intervals.

    Rows that share an id are copies and count once.
    """
    posts = _posts(spark, base_dir).select("id_str", "username", "created_at", "is_promo").dropDuplicates(["id_str"])
    posts = posts.where("username is not null").select("username", "is_promo", F.hour("created_at").alias("hour"), wall_micros("created_at").alias("at"))
    posts = cut_lineage(posts, "account-posts")
    totals = posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        (F.avg(F.col("is_promo").cast("int")) * 100.0).alias("promo_pct"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour")))).cast("int").alias("active_hours"),
    )
    medians = group_quantiles(gaps_between(posts, "username", "at"), ["username"], "gap", weight="n")
    gap = (F.col("quantiles")[0] / 1e6).alias("median_gap_seconds")
    return totals.join(medians.select("username", gap), "username", "left")


def top_spammers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Accounts with the most promotional posts."""
    posts = _posts(spark, base_dir).where(is_promo() & F.col("username").isNotNull())
    counts = posts.groupBy("username").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.desc("posts"), F.asc("username")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "username", "posts")


def browse_posts(spark: SparkSession, base_dir: str, sentiment: str | None = None,
                 organic_n: int = 20, promo_n: int = 50) -> DataFrame:
    """The first stored organic rows (optionally of one sentiment) and promo rows."""
    posts = _posts(spark, base_dir, stored_order=True)
    organic_filter = is_organic()
    if sentiment is not None:
        organic_filter = organic_filter & (F.col("sentiment") == F.lit(sentiment))
    cols = ("id_str", "username", "date_only", "full_text", "sentiment", "favorite_count", "retweet_count")

    def first_rows(cond, name, n):
        rows = posts.where(cond).orderBy(ORDER_COL).limit(n)
        return rows.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(ORDER_COL)).cast("int").alias("position"),
            *cols,
        )

    return first_rows(organic_filter, "organic", organic_n).unionByName(first_rows(is_promo(), "promo", promo_n))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of organic conversation, without stop words."""
    posts = _posts(spark, base_dir).where(is_organic() & F.col("clean_text").isNotNull()).select("clean_text")
    return text.top_words(spread(posts), "clean_text", tables.stop_words(spark, base_dir), 10)


def word_cloud_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word weights of the positive, negative and promo word clouds.

    One scan: every post contributes to the groups it belongs to through an
    array of (group, text) pairs.
    """
    posts = _posts(spark, base_dir)
    org = is_organic()
    pairs = F.array(
        F.when(org & (F.col("sentiment") == "Positif"), F.struct(F.lit("positive").alias("g"), F.col("clean_text").alias("t"))),
        F.when(org & (F.col("sentiment") == "Negatif"), F.struct(F.lit("negative").alias("g"), F.col("clean_text").alias("t"))),
        F.when(is_promo(), F.struct(F.lit("promo").alias("g"), F.col("full_text").alias("t"))),
    )
    groups = posts.select(F.explode(F.filter(pairs, lambda p: p.isNotNull() & p["t"].isNotNull())).alias("p"))
    groups = spread(groups.select(F.col("p.g").alias("word_group"), F.col("p.t").alias("text")))
    return text.grouped_word_weights(groups, tables.stop_words(spark, base_dir), 200)


# --- TF-IDF and topics --------------------------------------------------------

def topic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organic posts with text: one document per stored row, keyed by stored position."""
    posts = tables.with_row_key(_posts(spark, base_dir)).where(is_organic() & F.col("clean_text").isNotNull())
    return posts.select(F.col(tables.ROW_KEY_COL).alias("doc_key"), "id_str", "clean_text")


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of organic posts over the 500 most frequent kept terms."""
    docs = text.tokenised(spread(topic_documents(spark, base_dir)), carry=("id_str",))
    return text.tfidf_long(docs, text.tfidf_vocabulary(docs), carry=("id_str",)).select("id_str", "term", "weight")


def stand_in_topic(id_col: str = "id_str") -> F.Column:
    """A fixed topic per document: the numeric post id modulo 4."""
    return (F.col(id_col).cast("decimal(38,0)") % 4).cast("int")


def topic_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per topic with display labels, under the id-modulo-4 topics."""
    docs = topic_documents(spark, base_dir).select(stand_in_topic().alias("topic"))
    counts = docs.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(
        "topic", F.concat(F.lit("Topik "), (F.col("topic") + 1).cast("string")).alias("topic_label"), "posts"
    )


def topic_terms(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten heaviest centroid terms per topic, under the id-modulo-4 topics."""
    docs = text.tokenised(spread(topic_documents(spark, base_dir)).withColumn("topic", stand_in_topic()), carry=("topic",))
    weights = text.tfidf_long(docs, text.tfidf_vocabulary(docs), carry=("topic",))
    sizes = docs.groupBy("topic").agg(F.count(F.lit(1)).alias("docs"))
    sums = weights.groupBy("topic", "term").agg(F.sum("weight").alias("w"))
    centroid = sums.join(sizes, "topic").select("topic", "term", (F.col("w") / F.col("docs")).alias("weight"))
    ranked = top_k_per_group(centroid, ["topic"], [F.desc("weight"), F.asc("term")], n)
    return ranked.select("topic", "rank", "term", "weight")


def posts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored posts written as a table and read back."""
    return write_parquet(scored_posts(spark, base_dir), new_work_path(spark, "posts"))


def fitted_topics(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42, carry=("id_str",)) -> tuple[DataFrame, DataFrame]:
    """Organic posts (the columns in ``carry``) with the topic k-means gives their TF-IDF vectors, and the topics' centroids.

    The vocabulary (at most 500 terms with their IDF) is the only thing taken to
    the driver; vectors are built in the JVM by a fixed-vocabulary
    ``CountVectorizerModel``, scaled by IDF and L2-normalised, then clustered by
    MLlib k-means.  Posts without text get a NULL topic.
    """
    from ..operators.topics import fit_topics

    if not 2 <= k <= 8:
        raise ValueError("k must be between 2 and 8")
    posts = tables.with_row_key(_posts(spark, base_dir)).where(is_organic())
    docs = posts.withColumnRenamed(tables.ROW_KEY_COL, "doc_key").withColumn("engagement_score", engagement_score())
    return fit_topics(spread(docs.select("doc_key", "clean_text", *carry)), k, seed, carry=carry)


def topic_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Topic (0 .. k-1) of every organic post; NULL for posts without text."""
    return fitted_topics(spark, base_dir, k, seed)[0].select("id_str", "topic")


def fitted_topic_terms(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest centroid terms of each fitted topic, with the number of its posts."""
    posts, centroids = fitted_topics(spark, base_dir)
    sizes = posts.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(centroids, ["topic"], [F.desc("weight"), F.asc("term")], n)
    return ranked.join(sizes, "topic").select("topic", "posts", "rank", "term", "weight")


def _topic_label() -> F.Column:
    return F.concat(F.lit("Topik "), (F.col("topic") + 1).cast("string"))


def topic_report(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Size and ten heaviest terms of each topic found in organic conversation.

    A centroid is the mean of its posts' TF-IDF vectors, so its weights are the mean
    weights of the terms.  Each post's topic and the centroids stay as written tables.
    """
    posts, centroids = fitted_topics(spark, base_dir, k)
    sizes = posts.where("topic is not null").groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    heaviest = top_k_per_group(centroids.where("weight > 0"), ["topic"], [F.desc("weight"), F.asc("term")], 10)
    listed = heaviest.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("top"))
    listed = sizes.join(listed, "topic", "left").withColumn("top", F.coalesce("top", F.array().cast("array<struct<rank: int, term: string, weight: double>>")))
    return listed.select("topic", _topic_label().alias("topic_label"), "posts", F.col("top.term").alias("terms"), F.col("top.weight").alias("weights"))


def topic_trends(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Posts, negative share and mean engagement of each fitted topic, day by day."""
    measures = ("date_only", "sentiment", "engagement_score")
    posts, _ = fitted_topics(spark, base_dir, k, carry=measures)
    negative = F.count_if(F.col("sentiment") == "Negatif")
    return posts.where("topic is not null").groupBy("topic", "date_only").agg(
        _topic_label().alias("topic_label"), F.count(F.lit(1)).alias("posts"),
        (negative / F.count(F.lit(1)) * 100.0).alias("negative_pct"), F.avg("engagement_score").alias("avg_engagement"),
    )
