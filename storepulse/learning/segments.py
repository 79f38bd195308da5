"""K-means clustering of apps by their star rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import sum_columns
from storepulse.operators import metrics
from storepulse.scratch import materialize_with_metrics

SHARE_COLUMNS = tuple(f"share_{stars}" for stars in ratings.STARS)


def segment_by_star_shares(
    reviews: DataFrame, segments: int = 5, min_reviews: int = 10, seed: int = 0
) -> DataFrame:
    """Return the star shares, k-means `segment` and centroid `distance` of each app with at least `min_reviews`.

    Segments are numbered from 1 by descending mean rating, so the numbers are roughly comparable across runs.
    """
    shares = [
        (F.col(count) / F.col("reviews")).alias(share)
        for count, share in zip(metrics.STAR_COLUMNS, SHARE_COLUMNS)
    ]
    profiles, stats = materialize_with_metrics(
        metrics.compute_star_counts(reviews)
        .filter(F.col("reviews") >= min_reviews)
        .select("app_id", "reviews", *shares),
        apps=F.count("*"),
    )
    if stats["apps"] < 2:
        return profiles.withColumns({"segment": F.lit(1), "distance": F.lit(0.0)})

    points = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    clustered = (
        KMeans(k=segments, maxIter=40, tol=1e-3, solver="row", seed=seed)
        .fit(points)
        .transform(points)
    )
    centroids = (
        clustered.groupBy("prediction")
        .agg(F.array(*map(F.avg, SHARE_COLUMNS)).alias("shares"))
        .collect()
    )
    centroids.sort(
        key=lambda row: -sum(
            stars * share for stars, share in zip(ratings.STARS, row.shares)
        )
    )

    segment = F.array_position(
        F.lit([row.prediction for row in centroids]), F.col("prediction")
    ).cast("int")
    centroid = F.element_at(F.array(*(F.lit(row.shares) for row in centroids)), segment)
    distance = F.sqrt(
        sum_columns(
            (F.col(name) - centroid[index]) ** 2
            for index, name in enumerate(SHARE_COLUMNS)
        )
    )
    return clustered.select(
        *profiles.columns, segment.alias("segment"), distance.alias("distance")
    )
