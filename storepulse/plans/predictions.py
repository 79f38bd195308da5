"""Jobs that train a model on the raw feeds and apply it. The models are in `storepulse.learning`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.learning import forecast, recommend, segments, text_models, topics
from storepulse.learning.text_models import SentimentModel
from storepulse.operators import sentiment
from storepulse.scratch import materialize
from storepulse.session import repartition_small_scan
from storepulse.sources.feeds import APPS, LABELS, REVIEWS, UNORDERED_REVIEWS
from storepulse.sources.output import OutputStore


def learned_sentiment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on human labels, save it, and flag contradictions using the saved model.

    The job report includes the model's accuracy on the held-out test set.
    """
    output = OutputStore(spark, output_dir)
    review_texts = repartition_small_scan(
        REVIEWS.read(spark, input_dir).select("line_no", "app_id", "score", "content")
    )
    reviews = text_models.with_split(review_texts, LABELS.read(spark, input_dir))
    labelled = materialize(
        reviews.filter(F.col("labelled").isNotNull()).select(
            "split", "labelled", "content"
        )
    )
    trained_model = SentimentModel.fit(
        labelled.filter(F.col("split") == text_models.TRAIN)
    )

    classifier = SentimentModel.load(
        output.replace("sentiment_model", trained_model.save)
    )
    is_correct = (F.col("sentiment") == F.col("labelled")).cast("int")
    test_predictions = classifier(labelled.filter(F.col("split") == text_models.TEST))
    test_metrics = test_predictions.agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    ).first()
    output.report("learned_sentiment", **test_metrics.asDict())
    flagged = sentiment.flag_contradictions(classifier(reviews))
    return flagged.select(
        "line_no", "app_id", "score", "split", "sentiment", "contradiction"
    )


def predict_score_from_text(
    spark: SparkSession, input_dir: str, learn_before: str = "2025-07-01"
) -> DataFrame:
    """Predict ratings from review text, to impute missing scores and flag ratings far from the prediction."""
    return text_models.predict_scores(REVIEWS.read(spark, input_dir), learn_before)


def app_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster apps by star rating distribution, separating high-rated, low-rated and polarising apps."""
    return segments.segment_by_star_shares(UNORDERED_REVIEWS.read(spark, input_dir))


def forecast_review_volume(
    spark: SparkSession, input_dir: str, first_week: str = "2025-11-03"
) -> DataFrame:
    """Forecast each category's weekly review volume eight weeks ahead, with actuals for comparison."""
    return forecast.forecast_weekly_volume(
        UNORDERED_REVIEWS.read(spark, input_dir),
        APPS.read(spark, input_dir),
        first_week,
    )


def complaint_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a topic model on low-rated reviews and report each app's topic distribution."""
    return topics.complaint_topics(REVIEWS.read(spark, input_dir))


def recommend_apps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn user preferences from ratings and recommend ten apps that each user has not yet reviewed."""
    return recommend.recommend(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )
