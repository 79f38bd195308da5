"""Label propagation that groups apps into niches: communities of apps reviewed by the same users.

Users vote for niches rather than app pairs, so an iteration costs a few rows per review, however many apps a user has.
Those rows are purely numeric: users and apps are encoded as integers once, before the first iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_row_number
from storepulse.scratch import materialize, materialize_with_metrics, release

PASSES = 6


def find_niches(interactions: DataFrame, passes: int = PASSES) -> DataFrame:
    """Assign a `niche`, labelled with an app id, to each app in the distinct (`userName`, `app_id`) rows.

    Every app starts in its own niche. In each iteration, each of its users votes for the niche that contains most of
    their other apps, and the app joins the niche whose votes most exceed the count expected by chance. A different
    third of the apps is skipped in each iteration, to prevent two apps from swapping niches indefinitely.
    """
    # Indices preserve the order of the app ids, so ties break the same way.
    indexed_apps = with_row_number(
        interactions.groupBy("app_id").agg(F.count("*").alias("users")),
        ["app_id"],
        "app",
    )
    apps, stats = materialize_with_metrics(
        indexed_apps.withColumns({"niche": F.col("app"), "volume": F.col("users")}),
        reviews=F.sum("users"),
    )
    edges = materialize(_encode_multi_app_users(interactions, apps))
    for iteration in range(passes):
        is_active = F.pmod(F.xxhash64(F.lit(iteration), "app_id"), F.lit(3)) > 0
        updates = _best_niches(
            edges, apps.withColumn("takes_part", is_active), stats["reviews"] or 1
        )
        updated_apps = apps.join(updates, "app", "left").select(
            "app_id", "app", "users", F.coalesce("best", "niche").alias("niche")
        )
        volumes = updated_apps.groupBy("niche").agg(F.sum("users").alias("volume"))
        previous_apps = apps
        apps = materialize(lookup(updated_apps, volumes, "niche"))
        release(previous_apps)
    release(edges)
    niche_names = apps.select(
        F.col("app").alias("niche"), F.col("app_id").alias("name")
    )
    return lookup(apps, niche_names, "niche").select(
        "app_id", F.col("name").alias("niche")
    )


def _encode_multi_app_users(interactions: DataFrame, apps: DataFrame) -> DataFrame:
    """Encode rows as integer (`user`, `app`) pairs. Single-app users have no other app to vote by and are dropped."""
    encoded = lookup(interactions, apps.select("app_id", "app"), "app_id", "inner")
    users = (
        encoded.groupBy("userName")
        .agg(F.collect_list("app").alias("apps"))
        .filter(F.size("apps") > 1)
    )
    return users.withColumn("user", F.monotonically_increasing_id()).select(
        "user", F.explode("apps").alias("app")
    )


def _best_niches(edges: DataFrame, apps: DataFrame, total_reviews: int) -> DataFrame:
    labelled_edges = lookup(edges, apps.drop("app_id"), "app").repartition("user")
    with_counts = labelled_edges.withColumn(
        "held", F.count("*").over(Window.partitionBy("user", "niche"))
    )
    # Sort each user's apps by most frequent niche. Each app takes its vote from the first row other than its own.
    user_window = Window.partitionBy("user").orderBy(F.desc("held"), "volume", "niche")
    is_first = F.row_number().over(user_window) == 1
    vote, volume = (
        F.when(is_first, F.lead(name).over(user_window)).otherwise(
            F.first(name).over(user_window)
        )
        for name in ("niche", "volume")
    )
    votes = with_counts.withColumns({"vote": vote, "vote_volume": volume}).filter(
        "takes_part"
    )

    others_volume = F.col("vote_volume") - F.when(
        F.col("vote") == F.col("niche"), F.col("users")
    ).otherwise(0)
    vote_counts = votes.groupBy(
        "app", "users", "vote", others_volume.alias("others_volume")
    ).count()
    expected_minus_observed = F.col("users") / total_reviews * F.col(
        "others_volume"
    ) - F.col("count")
    return vote_counts.groupBy("app").agg(
        F.min_by("vote", F.struct(expected_minus_observed, "vote")).alias("best")
    )
