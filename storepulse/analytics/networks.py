"""Graph analytics over apps, developers and reviewers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.text import trimmed
from storepulse.operators import graphs, overlap
from storepulse.operators.joins import lookup, assign_surrogate_ids
from storepulse.operators.ordering import with_previous_row
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_valid_time,
    filter_has_app_id,
    filter_valid_score,
    filter_identified_users,
)
from storepulse.scratch import materialize, materialize_with_metrics


def find_competitors(reviews: DataFrame, count: int = 5) -> DataFrame:
    """Return each app's top `count` competitors, ranked by the similarity of their reviewer sets."""
    app_reviewers = filter_identified_users(filter_has_app_id(reviews)).select(
        F.col("app_id").alias("item"), F.col("userName").alias("member")
    )
    similar_apps = overlap.find_most_similar_sets(app_reviewers, count)
    return similar_apps.toDF(
        "app_id", "place", "competitor_id", "shared_reviewers", "similarity"
    )


def find_publisher_groups(apps: DataFrame) -> DataFrame:
    """Group developers that are linked, directly or transitively, by a shared email address or website."""
    apps_with_developer = apps.filter(F.col("developer").isNotNull())
    contact_columns = ["developerEmail", "developerWebsite"]
    contacts = (
        apps_with_developer.select(
            "developer",
            *(F.lower(trimmed(name)).alias(name) for name in contact_columns)
        )
        .unpivot("developer", contact_columns, "kind", "contact")
        .filter(F.col("contact") != "")
    )
    components = graphs.connected_components(
        graphs.build_star_edges(contacts, ["kind", "contact"], "developer")
    )
    apps_with_group = lookup(
        apps_with_developer, components, F.col("developer") == F.col("node")
    ).select(
        "developer", "appId", F.coalesce("component", "developer").alias("group_name")
    )
    group_sizes = apps_with_group.groupBy("group_name").agg(
        F.count_distinct("developer").alias("group_size"),
        F.count_distinct("appId").alias("group_apps"),
    )
    members = apps_with_group.select("developer", "group_name").distinct()
    return lookup(members, group_sizes, "group_name").select(
        "developer", "group_name", "group_size", "group_apps"
    )


def detect_five_star_rings(reviews: DataFrame, min_size: int = 3) -> DataFrame:
    """Return members of review rings: users linked by five-star reviews of two or more apps on the same days."""
    five_star_reviews = filter_valid_time(
        filter_identified_users(
            filter_has_app_id(reviews.filter(F.col("score") == ratings.STARS[-1]))
        )
    ).select(
        F.col("userName").alias("person"),
        F.col("app_id").alias("place"),
        F.to_date("review_at").alias("day"),
    )
    members = graphs.connected_components(
        overlap.build_co_occurrence_edges(five_star_reviews)
    ).toDF("userName", "group_name")
    rings = (
        members.groupBy("group_name")
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= min_size)
    )
    return lookup(members, rings, "group_name", "inner").select(
        "userName", "group_name", "group_size"
    )


def adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute each app's rating adjusted for user bias.

    A score is modelled as the global mean plus an app effect plus a user bias. Both are fitted by alternating least
    squares and shrunk toward zero as if by `shrinkage` average reviews, so small samples cannot yield extreme values.
    """
    app_user_totals, global_metrics = materialize_with_metrics(
        filter_valid_score(
            filter_identified_users(filter_has_app_id(get_latest_versions(reviews)))
        )
        .groupBy("app_id", "userName")
        .agg(F.count("*").alias("rows"), F.sum("score").alias("score_sum")),
        mean=F.sum("score_sum") / F.sum("rows"),
    )
    global_mean = F.lit(global_metrics["mean"]).cast("double")
    app_keys = assign_surrogate_ids(app_user_totals, "app_id", "app")
    user_keys = assign_surrogate_ids(app_user_totals, "userName", "user")
    pairs = lookup(lookup(app_user_totals, app_keys, "app_id"), user_keys, "userName")
    pairs = materialize(pairs.select("app", "user", "rows", "score_sum"))

    def fit_offsets(group_key: str, pairs_with_offsets: DataFrame) -> DataFrame:
        residual = F.col("score_sum") - F.col("rows") * (global_mean + F.col("offset"))
        return pairs_with_offsets.groupBy(group_key).agg(
            (F.sum(residual) / (F.sum("rows") + shrinkage)).alias("offset")
        )

    def make_update_step(
        group_key: str, join_key: str
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda offsets: fit_offsets(
            group_key, lookup(pairs, offsets, join_key, "inner")
        )

    initial_effects = fit_offsets("app", pairs.withColumn("offset", F.lit(0.0)))
    app_effects = graphs.iterate_with_checkpoints(
        initial_effects,
        [make_update_step("user", "app"), make_update_step("app", "user")]
        * (iterations - 1),
    )
    return (
        pairs.groupBy("app")
        .agg(
            F.sum("rows").alias("reviews"),
            (F.sum("score_sum") / F.sum("rows")).alias("avg_score"),
        )
        .join(app_effects, "app")
        .join(app_keys, "app")
        .select(
            "app_id",
            "reviews",
            "avg_score",
            (global_mean + F.col("offset")).alias("adjusted_score"),
        )
    )


def app_switch_pagerank(
    reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute app PageRank, with an edge from A to B when a user reviews A and next gives B a higher score."""
    review_events = filter_valid_time(
        filter_valid_score(filter_identified_users(filter_has_app_id(reviews)))
    ).select("userName", "review_at", "line_no", "app_id", "score")
    edges = (
        with_previous_row(review_events, "userName", ["review_at", "line_no"])
        .filter(
            (F.col("app_id") != F.col("previous.app_id"))
            & (F.col("score") > F.col("previous.score"))
        )
        .groupBy(
            F.col("previous.app_id").alias("source"), F.col("app_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    return graphs.page_rank(edges, iterations, damping).toDF(
        "app_id", "moves_in", "moves_out", "switch_rank"
    )
