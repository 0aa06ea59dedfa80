"""Detect complaints in review messages with a bag-of-words naive Bayes classifier."""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero
from weirhouse.functions.text import tokenize
from weirhouse.operators.skew import lookup_join
from weirhouse.shop import ShopDataset
from weirhouse.sources.workspace import materialize

# Number of feature hashing buckets, which limits the model to a few megabytes.
NUM_HASHED_TERMS = 1 << 18
# Sentinel term added to every message, so its counts give the number of messages per class.
ALL_MESSAGES_TERM = -1
# Weights are summed as fixed-point integers so that identical messages get identical scores.
WEIGHT_SCALE = 1_000_000


def build_review_examples(reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid score, a date, a message and a unique ID, labeled `is_complaint`."""
    labeled = reviews.filter(F.col("review_score").between(1, 5)).select(
        "review_id",
        "review_creation_date",
        "review_message",
        (F.col("review_score") <= 2).alias("is_complaint"),
    )
    # Materialize the few duplicate IDs so their size is known and the join avoids shuffling messages.
    duplicate_ids = materialize(
        reviews.groupBy("review_id").count().filter(F.col("count") > 1)
    )
    return lookup_join(labeled.dropna(), duplicate_ids, "review_id", "left_anti")


def _explode_terms() -> Column:
    """Explode a message into one row per distinct hashed term, plus the sentinel term."""
    hashed = F.transform(
        tokenize("review_message"), lambda word: F.pmod(F.hash(word), NUM_HASHED_TERMS)
    )
    return F.explode(F.array_union(hashed, F.lit([ALL_MESSAGES_TERM]))).alias("term")


def fit_term_weights(examples: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log-odds of a complaint and each term's scaled log-likelihood ratio."""
    counts = materialize(
        examples.select("is_complaint", _explode_terms())
        .groupBy("term")
        .agg(
            F.count_if("is_complaint").alias("complaints"),
            F.count_if(~F.col("is_complaint")).alias("others"),
        )
    )
    is_word = F.col("term") != ALL_MESSAGES_TERM
    totals = (
        sum_or_zero(F.when(condition, F.col(class_name)))
        for condition in (~is_word, is_word)
        for class_name in ("complaints", "others")
    )
    [(vocab_size, num_complaints, num_others, num_complaint_words, num_other_words)] = (
        counts.agg(F.count_if(is_word) + 1, *totals).collect()
    )
    complaint_likelihood = (F.col("complaints") + 1) / (
        num_complaint_words + vocab_size
    )
    other_likelihood = (F.col("others") + 1) / (num_other_words + vocab_size)
    weight = (F.ln(complaint_likelihood / other_likelihood) * WEIGHT_SCALE).cast(
        "bigint"
    )
    prior = log((num_complaints + 1) / (num_others + 1))
    return prior, counts.filter(is_word).select("term", weight.alias("evidence"))


def score_messages(training: DataFrame, reviews: DataFrame) -> DataFrame:
    """Replace each review's message with a `complaint_score` from 0 to 1."""
    prior, term_weights = fit_term_weights(training)
    group_columns = [name for name in reviews.columns if name != "review_message"]
    # Words are not independent, so normalize by length to stop long messages saturating at 0 or 1.
    log_odds = prior + sum_or_zero("evidence") / WEIGHT_SCALE / F.sqrt(F.count("*"))
    return (
        reviews.select(*group_columns, _explode_terms())
        .join(F.broadcast(term_weights), "term", "left")
        .groupBy(*group_columns)
        .agg((1 / (1 + F.exp(-log_odds))).alias("complaint_score"))
    )


def review_complaint_scores(
    spark: SparkSession, data_dir: str, learn_before: date = date(2018, 7, 1)
) -> DataFrame:
    """Train on reviews before `learn_before` and return scores and actual labels for the rest."""
    examples = build_review_examples(ShopDataset(spark, data_dir)["reviews"])
    is_training = F.col("review_creation_date") < learn_before
    holdout = examples.filter(~is_training).drop("review_creation_date")
    return score_messages(examples.filter(is_training), holdout)
