"""Sentiment and complaint topic models for reviews. No lexicon or language is assumed."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import distinct_words
from orderlens.models.fitting import DEFAULT_CUTOFF, get_fallback_probability
from orderlens.models.topics import keywords, assign_dominant_topics
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import descending_order, top_k_per_group
from orderlens.plans import facts
from orderlens.plans.fulfilment import get_valid_reviews
from orderlens.schema import CATEGORY
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

HIGHEST_NEGATIVE_SCORE = 2
WORD_BUCKETS = 1 << 16
WORD_SMOOTHING = 0.3
# Complaint word thresholds: negative review count, lift over other reviews, and significance.
MIN_WORD_REVIEWS = 3
MIN_WORD_LIFT = 2
MIN_WORD_Z_SCORE = 3
KEYWORDS_PER_TOPIC = 6
# Placeholder topic and keywords for reviews with no complaint words.
UNASSIGNED_TOPIC = -1
UNASSIGNED_KEYWORDS = "(unassigned)"


def tokenize_reviews(tables: Tables) -> DataFrame:
    """Return reviews with a valid score, adding ``words`` and a 0/1 ``is_negative`` label."""
    return get_valid_reviews(tables).withColumns(
        {
            "words": distinct_words("review_comment_title", "review_comment_message"),
            "is_negative": F.expr(f"bigint(review_score <= {HIGHEST_NEGATIVE_SCORE})"),
        }
    )


def review_sentiment_model(
    spark: SparkSession, store: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a 1 or 2 score for reviews with a message from ``cutoff`` on.

    A Naive Bayes model is trained on the title and message words of earlier reviews.
    ``is_negative`` is returned for evaluation only.
    """
    reviews = tokenize_reviews(open_store(spark, store))
    reviews = known(reviews, "review_comment_message", "review_creation_date")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    )
    features_df = hashing_tf.transform(reviews)
    is_test = F.expr(f"date(review_creation_date) >= DATE '{cutoff}'")
    train_df = features_df.filter(~is_test).withColumnRenamed("is_negative", "label")
    test_df = features_df.filter(is_test)
    probability = get_fallback_probability(train_df)
    if probability is None:
        test_df = NaiveBayes(smoothing=WORD_SMOOTHING).fit(train_df).transform(test_df)
        probability = vector_to_array("probability")[1]
    return test_df.select(
        "review_id",
        "order_id",
        "is_negative",
        probability.alias("negative_probability"),
    )


def review_complaint_topics(
    spark: SparkSession, store: str, *, topics: int = 6
) -> DataFrame:
    """Extract complaint topics from negative reviews and rank them within each category.

    Returns one row per category and ``topic``, with the topic's ``keywords``, its number of
    ``reviews``, their ``share`` of the category's complaints and its rank (``position``). A
    ``lift`` above 1 means the topic is more common in this category than overall. A review counts
    once for each category in its order, or under ``(unknown)`` if there is none. Every negative
    review with at least one word is included; those with no complaint words rank last, as topic -1.
    """
    tables = open_store(spark, store)
    complaints = assign_complaint_topics(tokenize_reviews(tables), topics)
    order_counts = complaints.groupBy("order_id", "topic", "keywords").count()
    product_categories = (
        facts.get_product_categories(tables).select("product_id", CATEGORY).distinct()
    )
    order_categories = join_aggregate(
        tables.items, product_categories, "product_id"
    ).select("order_id", CATEGORY)
    category_counts = (
        order_counts.join(order_categories.distinct(), "order_id", "left")
        .groupBy(facts.category_or_unknown(), "topic", "keywords")
        .agg(F.expr("sum(count) AS reviews"))
        .withColumn(
            "share", F.expr("reviews / sum(reviews) OVER (PARTITION BY category)")
        )
    )
    sort_order = [
        F.col("topic") == UNASSIGNED_TOPIC,
        *descending_order("reviews", "topic"),
    ]
    ranked = top_k_per_group(category_counts, ["category"], sort_order, topics + 1)
    return ranked.selectExpr(
        "category",
        "position",
        "topic",
        "keywords",
        "reviews",
        "share",
        "share * sum(reviews) OVER () / sum(reviews) OVER (PARTITION BY topic) AS lift",
    )


def assign_complaint_topics(reviews: DataFrame, num_topics: int) -> DataFrame:
    """Return ``order_id``, dominant ``topic`` and ``keywords`` for each non-empty negative review.

    Topics are fitted only on words that distinguish negative reviews from the rest.
    """
    documents = reviews.filter("size(words) > 0").withColumn(
        "text", F.monotonically_increasing_id()
    )
    reviews = materialize(documents.select("text", "order_id", "is_negative", "words"))
    complaints = reviews.filter("is_negative = 1")
    tokens = complaints.selectExpr("text", "explode(words) AS word")
    tokens = materialize(
        join_aggregate(tokens, _select_complaint_words(reviews), "word", "left_semi")
    )
    assignments = materialize(assign_dominant_topics(tokens, num_topics))
    topic_keywords = keywords(tokens.join(assignments, "text"), KEYWORDS_PER_TOPIC)
    review_topics = join_aggregate(assignments, topic_keywords, "topic", "left").fillna(
        {"keywords": ""}
    )
    return complaints.join(review_topics, "text", "left").select(
        "order_id",
        F.coalesce("topic", F.lit(UNASSIGNED_TOPIC)).alias("topic"),
        F.coalesce("keywords", F.lit(UNASSIGNED_KEYWORDS)).alias("keywords"),
    )


def _select_complaint_words(reviews: DataFrame) -> DataFrame:
    """Select words overrepresented in negative reviews, by count, lift and z-score thresholds."""
    num_negative, num_other = reviews.selectExpr(
        "count_if(is_negative = 1)", "count_if(is_negative = 0)"
    ).first()
    word_counts = group_by_non_null(
        reviews.selectExpr("is_negative", "explode(words) AS word"), "word"
    ).agg(
        F.expr("sum(is_negative) AS negative"), F.expr("sum(1 - is_negative) AS other")
    )
    negative_rate = num_negative / max(num_negative + num_other, 1)
    expected = f"(negative + other) * {negative_rate!r}D"
    return word_counts.filter(
        f"negative >= {MIN_WORD_REVIEWS}"
        f" AND negative * {num_other}D >= {MIN_WORD_LIFT} * other * {num_negative}D"
        f" AND negative - {expected} >= {MIN_WORD_Z_SCORE} * sqrt({expected} * {1 - negative_rate!r}D)"
    )
