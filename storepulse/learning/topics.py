"""Topic clustering of complaints, using bisecting k-means on their TF-IDF vectors.

A complaint is a sentence or two, so it is assumed to have one topic. Feature hashing needs no vocabulary and
drops no words, and every training iteration reads every complaint.
"""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.text import words
from storepulse.operators.dedupe import top_n_per_group
from storepulse.operators.joins import lookup
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_has_app_id,
    filter_valid_score,
)
from storepulse.scratch import materialize, materialize_with_metrics


def complaint_topics(
    reviews: DataFrame,
    topics: int = 8,
    hash_buckets: int = 1 << 16,
    words_shown: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster low-rated reviews and return, per app and `topic`, its `top_words` and `share` of the app's `complaints`.

    Complaints with no words left after stop word removal get a null topic, so every app with complaints has a row
    and its shares sum to 1.
    """
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    has_words = F.size("words") > 0
    complaints, stats = materialize_with_metrics(
        filter_valid_score(filter_has_app_id(get_latest_versions(reviews)))
        .filter(ratings.is_low("score"))
        .select(
            "app_id",
            F.array_except(words(F.coalesce("content", F.lit(""))), stop_words).alias(
                "words"
            ),
        ),
        worded=F.count_if(has_words),
    )
    assigned = complaints.filter(~has_words).withColumn(
        "topic", F.lit(None).cast("int")
    )
    if stats["worded"]:
        assigned = materialize(
            assigned.union(
                _with_topic(complaints.filter(has_words), topics, hash_buckets, seed)
            )
        )

    topic_counts = assigned.groupBy("app_id", "topic").count()
    topic_counts = topic_counts.withColumn(
        "complaints", F.sum("count").over(Window.partitionBy("app_id"))
    )
    return lookup(topic_counts, _top_words(assigned, words_shown), "topic").select(
        "app_id",
        "topic",
        "top_words",
        "complaints",
        (F.col("count") / F.col("complaints")).alias("share"),
    )


def _with_topic(
    complaints: DataFrame, topics: int, hash_buckets: int, seed: int
) -> DataFrame:
    term_counts = HashingTF(
        numFeatures=hash_buckets, inputCol="words", outputCol="counts"
    ).transform(complaints)
    tfidf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(term_counts)
        .transform(term_counts)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    clustered = (
        BisectingKMeans(k=topics, maxIter=8, seed=seed).fit(vectors).transform(vectors)
    )
    return clustered.select(
        *complaints.columns, (F.col("prediction") + 1).alias("topic")
    )


def _top_words(assigned: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's most distinctive words: those that are frequent in it and rare in other topics."""
    word_counts = (
        assigned.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    score = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("word"))
        * F.col("count")
    )
    ranked = top_n_per_group(
        word_counts.withColumn("telling", score),
        ["topic"],
        [F.desc("telling"), "word"],
        top_n,
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return ranked.groupBy("topic").agg(
        F.array_join(sorted_words["word"], " ").alias("top_words")
    )
