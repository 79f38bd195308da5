"""Recommendations of top-rated apps in each user's niches. Uses all ratings, at a cost linear in their number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import zero_if_null
from storepulse.learning.niches import find_niches
from storepulse.operators.catalog import listed_app_ids
from storepulse.operators.dedupe import top_n_per_group
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_row_number
from storepulse.operators.review_log import filter_has_app_id, filter_identified_users
from storepulse.scratch import materialize

# Scores shrink towards zero as if each niche had this many extra neutral reviews, so a few reviews cannot dominate.
SHRINKAGE = 20

_NEUTRAL_STARS = 3
_PAGE_SIZE = 32
_RATINGS_PER_TASK = 25_000


def recommend(reviews: DataFrame, apps: DataFrame, count: int = 10) -> DataFrame:
    """Recommend to each identified user the top `count` listed apps they have not reviewed.

    A user's latest score for an app is a positive preference above three stars and a negative one below. An app's
    `strength` is the sum of its preferences, normalized by the store's review count. If the user has reviewed in the
    app's niche, the niche's review count is used instead when that gives a higher value.
    """
    preferences = materialize(compute_user_preferences(reviews))
    candidates = generate_candidates(
        preferences, find_niches(preferences), listed_app_ids(apps), count
    )
    ranked = top_n_per_group(
        candidates, ["userName"], [F.desc("strength"), "app_id"], count
    )
    return ranked.select("userName", "place", "app_id", "strength")


def compute_user_preferences(reviews: DataFrame) -> DataFrame:
    """Return `liking` per user and reviewed app: the latest valid score scaled to [-1, 1], or 0 if there is none."""
    latest_score = F.max_by(
        "score", F.when(ratings.is_valid("score"), F.col("line_no"))
    )
    scaled = zero_if_null(
        (latest_score - _NEUTRAL_STARS) / (ratings.STARS[-1] - _NEUTRAL_STARS)
    )
    return (
        filter_identified_users(filter_has_app_id(reviews))
        .groupBy("userName", "app_id")
        .agg(scaled.alias("liking"))
    )


def generate_candidates(
    preferences: DataFrame, niches: DataFrame, listed_apps: DataFrame, count: int
) -> DataFrame:
    """Return unseen apps as (`userName`, `app_id`, `strength`) rows, guaranteed to include each user's top `count`.

    Apps are ranked once per niche and once globally, under a null niche. For a user who has reviewed n apps in a
    ranking, only its first `count` + n entries are needed. Each app is in only one niche, so there are at most
    2 * (`count` + 1) candidates per rating. They are shuffled as pages of a ranking and exploded only after
    partitioning by user, so filtering and ranking them needs no further shuffle.
    """
    # Spark would size partitions by their input, and the much larger exploded output would then spill.
    partitions = max(
        preferences.sparkSession.sparkContext.defaultParallelism,
        preferences.count() // _RATINGS_PER_TASK,
    )
    user_niches = (
        lookup(preferences, niches, "app_id")
        .select("userName", "niche")
        .repartition(partitions, "userName")
    )
    depths = (
        _with_global_niche(user_niches)
        .groupBy("userName", "niche")
        .agg((F.count("*") + count).alias("depth"))
    )
    page_starts = F.sequence(F.lit(0), F.col("depth") - 1, F.lit(_PAGE_SIZE))
    requests = depths.withColumn("start", F.explode(page_starts)).select(
        "userName",
        F.struct("niche", "start").alias("page"),
        (F.col("depth") - F.col("start")).alias("length"),
    )
    sliced_columns = (
        F.slice(name, 1, F.col("length")).alias(name) for name in ("app_id", "strength")
    )
    candidate_pages = _salted_join_pages(
        requests,
        _build_ranked_pages(preferences, niches, listed_apps),
        count,
        partitions,
    ).select("userName", *sliced_columns)

    # Add each reviewed app as a page with a null strength, which marks it as seen.
    seen_pages = preferences.select("userName", F.array("app_id").alias("app_id"))
    user_pages = candidate_pages.unionByName(
        seen_pages, allowMissingColumns=True
    ).repartition(partitions, "userName")
    exploded = user_pages.select(
        "userName", F.inline(F.arrays_zip("app_id", F.coalesce("strength", F.array())))
    )
    candidates = (
        exploded.toDF("userName", "app_id", "strength")
        .groupBy("userName", "app_id")
        .agg(
            F.max("strength").alias("strength"),
            F.bool_or(F.isnull("strength")).alias("is_seen"),
        )
    )
    return candidates.filter(~F.col("is_seen")).drop("is_seen")


def _with_global_niche(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "niche", F.explode(F.array_distinct(F.array("niche", F.lit(None))))
    )


def _build_ranked_pages(
    preferences: DataFrame, niches: DataFrame, listed_apps: DataFrame
) -> DataFrame:
    """Return one row per ranking `page` (niche, start): `app_id` and `strength` arrays, and the niche's `volume`."""
    totals = preferences.groupBy("app_id").agg(
        F.sum("liking").alias("liking"), F.count("*").alias("users")
    )
    app_stats = materialize(totals.join(niches, "app_id"))
    volumes = (
        _with_global_niche(app_stats)
        .groupBy(F.col("niche").alias("list"))
        .agg(F.sum("users").alias("volume"))
    )
    niche_apps = _with_global_niche(listed_apps.join(app_stats, "app_id", "left"))
    same_niche = F.col("niche").eqNullSafe(F.col("list"))
    strength = zero_if_null(F.col("liking") / (F.col("volume") + SHRINKAGE))
    scored = lookup(niche_apps, volumes, same_niche).select(
        "niche", "volume", "app_id", strength.alias("strength")
    )
    ranked = with_row_number(scored, ["niche", F.desc("strength"), "app_id"], "entry")
    offsets = ranked.groupBy("niche").agg(F.min("entry")).toDF("list", "first")

    position = F.col("entry") - F.col("first")
    page = F.struct("niche", (position - position % _PAGE_SIZE).alias("start"))
    entries = F.sort_array(F.collect_list(F.struct("entry", "app_id", "strength")))
    pages = (
        lookup(ranked, offsets, same_niche)
        .groupBy(page.alias("page"), "volume")
        .agg(entries.alias("entries"))
    )
    return materialize(
        pages.select("page", "volume", "entries.app_id", "entries.strength")
    )


def _salted_join_pages(
    requests: DataFrame, pages: DataFrame, count: int, partitions: int
) -> DataFrame:
    """Join each request to its `page`, salting hot pages that may have too many requests for one task.

    A user needs many ratings in a niche to request its later pages, so there are at most dozens of hot pages per task.
    """
    max_requests = F.col("volume") / F.greatest(
        F.col("page.start") - count + 1, F.lit(1)
    )
    pages = pages.withColumn(
        "copies", F.greatest(F.ceil(max_requests / _RATINGS_PER_TASK), F.lit(1))
    )
    hot_pages = F.broadcast(pages.filter(F.col("copies") > 1).select("page", "copies"))
    salt = zero_if_null(F.pmod(F.xxhash64("userName"), "copies"))
    # Match the join key types up front. An implicit cast, even just for nullability, would add another shuffle.
    requests = requests.withColumn(
        "page", F.col("page").cast(pages.schema["page"].dataType)
    )
    salted = (
        requests.join(hot_pages, "page", "left").withColumn("copy", salt).drop("copies")
    )
    replicated = pages.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return salted.repartition(partitions, "page", "copy").join(
        replicated.hint("shuffle_hash"), ["page", "copy"]
    )
