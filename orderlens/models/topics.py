"""Mixture-of-unigrams topic model for short documents, with one topic per document.

The vocabulary stays in a DataFrame and every iteration reads every document, so neither is capped.
Each topic is initialised from the documents containing one *anchor* word that earlier topics fit
poorly. A rare theme with distinctive words therefore gets a topic before a common theme is split.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import ROUNDING_TOLERANCE, total
from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import descending_order, top_k_per_group
from orderlens.sources.scratch import materialize, release

EM_ITERATIONS = 10
# Pseudo-count added to each topic, distributed according to corpus word frequencies.
SMOOTHING_WORDS = 20


def assign_dominant_topics(
    tokens: DataFrame, num_topics: int, num_iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Return the most likely ``topic`` per ``text``, given materialized ``(text, word)`` rows."""
    anchors = _select_anchor_words(tokens, num_topics)
    if not anchors:
        return tokens.selectExpr("text", "0L AS topic")
    anchor_counts = (F.count_if(F.col("word") == anchor) for anchor in anchors)
    topic_weights = tokens.groupBy("text").agg(F.array(*anchor_counts).alias("shares"))
    for _ in range(num_iterations):
        topic_weights = _run_em_step(tokens, topic_weights, len(anchors))
    return topic_weights.selectExpr(
        "text", "array_position(shares, array_max(shares)) - 1 AS topic"
    )


def keywords(topic_tokens: DataFrame, num_keywords: int) -> DataFrame:
    """Return the top ``keywords`` per ``topic``, ranked by count-weighted log lift."""
    counts = materialize(topic_tokens.groupBy("topic", "word").count())
    topic_totals = counts.groupBy("topic").agg(F.expr("sum(count) AS in_topic"))
    word_totals = counts.groupBy("word").agg(F.expr("sum(count) AS of_word"))
    lift = F.expr("count / in_topic / of_word") * counts.agg(F.sum("count")).scalar()
    weighted = join_aggregate(
        join_aggregate(counts, word_totals, "word"), topic_totals, "topic"
    ).withColumn("weight", F.col("count") * F.log(lift))
    candidates = weighted.filter(F.col("weight") > -ROUNDING_TOLERANCE)
    top_words = top_k_per_group(
        candidates, ["topic"], descending_order("weight", "word"), num_keywords
    )
    keywords_expr = "array_join(sort_array(collect_list(struct(position, word))).word, ' ') AS keywords"
    return top_words.groupBy("topic").agg(F.expr(keywords_expr))


def _select_anchor_words(tokens: DataFrame, num_topics: int) -> list[str]:
    """Greedily select frequent words from documents that the existing anchors fit poorly.

    A document's ``fit`` is its highest similarity to any anchor's documents, normalised by the
    mean similarity among those documents and capped at 1.
    """
    anchors = []
    best_fits = materialize(tokens.selectExpr("text", "0D AS fit").distinct())
    while len(anchors) < num_topics:
        anchor_score = F.expr("float(sqrt(count(*)) * pow(1 - avg(fit), 2)) AS promise")
        word_scores = tokens.join(best_fits, "text").groupBy("word").agg(anchor_score)
        candidates = word_scores.filter(~F.col("word").isin(anchors))
        top_candidate = candidates.orderBy(*descending_order("promise", "word")).first()
        if top_candidate is None:
            break
        anchors.append(top_candidate.word)
        seed_docs = tokens.filter(F.col("word") == top_candidate.word)
        centroid = tokens.join(seed_docs, "text", "left_semi").groupBy("word").count()
        mean_seed_fit = centroid.selectExpr("sum(pow(count, 2)) / max(count)").scalar()
        fits = (
            join_aggregate(tokens, centroid, "word")
            .groupBy("text")
            .agg(F.sum("count").alias("fit"))
        )
        combined_fits = best_fits.union(
            fits.withColumn("fit", F.least(F.col("fit") / mean_seed_fit, F.lit(1)))
        )
        previous = best_fits
        best_fits = materialize(
            combined_fits.groupBy("text").agg(F.max("fit").alias("fit"))
        )
        release(previous)
    return anchors


def _run_em_step(
    tokens: DataFrame, topic_weights: DataFrame, num_topics: int
) -> DataFrame:
    """Update each document's topic weights (``shares``) with one expectation-maximization step."""
    topic_cols = [f"topic_{topic}" for topic in range(num_topics)]
    topic_sums = (
        F.sum(F.col("shares")[topic]).alias(name)
        for topic, name in enumerate(topic_cols)
    )
    word_counts = materialize(
        tokens.join(topic_weights, "text")
        .groupBy("word")
        .agg(F.count("*").alias("overall"), *topic_sums)
    )
    totals = word_counts.agg(*map(total, ["overall", *topic_cols])).first()
    prior = SMOOTHING_WORDS * F.col("overall") / totals.overall
    log_scores = (
        F.sum(F.log((F.col(name) + prior) / (totals[name] + SMOOTHING_WORDS)))
        + math.log1p(totals[name])
        for name in topic_cols
    )
    return (
        tokens.join(word_counts, "word")
        .groupBy("text")
        .agg(F.array(*log_scores).alias("logs"))
        .withColumn(
            "odds", F.expr("transform(logs, log -> exp(log - array_max(logs)))")
        )
        .selectExpr(
            "text",
            "aggregate(odds, 0D, (a, b) -> a + b, sum -> transform(odds, x -> x / sum)) AS shares",
        )
    )
