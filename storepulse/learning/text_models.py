"""Models that predict sentiment and star rating from review text."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.sentiment import NEUTRAL, SENTIMENTS, normalize_text
from storepulse.functions.text import is_blank
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_valid_time,
    filter_valid_score,
)
from storepulse.operators.sentiment import get_valid_labels
from storepulse.scratch import cached, materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Terms are hashed into this many features, so the model size is independent of the vocabulary size.
FEATURES = 2**15

# Each iteration is a pass over the training data, and additional ones barely change the holdout error.
ITERATIONS = 10

# Match words in any script, and emoji, since some reviews contain nothing else.
_TOKEN_PATTERN = r"\p{L}+|\p{So}"


def with_features(df: DataFrame) -> DataFrame:
    """Add `features`: hashed binary unigrams and bigrams of `content`. Bigrams let a model learn "not good"."""
    next_tokens = F.slice("_tokens", 2, F.array_size("_tokens"))
    bigrams = F.zip_with(
        "_tokens", next_tokens, lambda first, second: F.concat_ws(" ", first, second)
    )
    terms = df.withColumn(
        "_tokens",
        F.regexp_extract_all(normalize_text("content"), F.lit(_TOKEN_PATTERN), 0),
    ).withColumn("_terms", F.concat("_tokens", bigrams))
    hashing_tf = HashingTF(
        numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features"
    )
    return hashing_tf.transform(terms).drop("_tokens", "_terms")


def _fit(estimator: Estimator, examples: DataFrame, label: Column) -> Model:
    """Fit on cached features, because an estimator makes multiple passes over its input."""
    with cached(
        with_features(examples).select("features", label.alias("label"))
    ) as training:
        return estimator.fit(training)


def with_split(
    reviews: DataFrame, labels: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Add the human-assigned label as `labelled`, and a `split` of train, test or unlabelled."""
    split = (
        F.when(F.col("labelled").isNull(), UNLABELLED)
        .when(F.col("line_no") % hold_out_every == 0, TEST)
        .otherwise(TRAIN)
    )
    return reviews.join(get_valid_labels(labels), "line_no", "left").withColumn(
        "split", split
    )


@dataclass(frozen=True)
class SentimentModel:
    """A trained classifier. Calling it adds `sentiment`, so it is a drop-in replacement for the keyword rule."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "SentimentModel":
        """Train on `content` and its `labelled` sentiment. With no examples, the model always predicts neutral."""
        if examples.isEmpty():
            always_neutral = (
                f"SELECT *, {SENTIMENTS.index(NEUTRAL)} AS prediction FROM __THIS__"
            )
            return cls(PipelineModel([SQLTransformer(statement=always_neutral)]))
        label = F.array_position(F.lit(list(SENTIMENTS)), F.col("labelled")) - 1
        classifier = LogisticRegression(
            family="multinomial", regParam=0.05, maxIter=ITERATIONS
        )
        model = _fit(classifier, examples, label)
        return cls(PipelineModel([model.setRawPredictionCol("").setProbabilityCol("")]))

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    def __call__(self, reviews: DataFrame) -> DataFrame:
        predicted = F.lit(list(SENTIMENTS))[F.col("prediction").cast("int")]
        sentiment = F.when(~is_blank("content"), predicted).otherwise(NEUTRAL)
        return self.pipeline.transform(with_features(reviews)).select(
            *reviews.columns, sentiment.alias("sentiment")
        )


def predict_scores(
    reviews: DataFrame, train_cutoff: str, mismatch_stars: float = 2
) -> DataFrame:
    """Train on review text written before `train_cutoff` (UTC) and predict scores for reviews at or after it.

    A review is flagged as a `mismatch` if its score differs from `predicted_score` by at least `mismatch_stars`.
    """
    is_training = F.col("review_at") < F.lit(train_cutoff).cast("timestamp")
    latest = materialize(
        filter_valid_time(get_latest_versions(reviews)).select(
            "reviewId", "app_id", "score", "content", "review_at"
        )
    )
    examples = filter_valid_score(latest.filter(is_training))
    to_predict = latest.filter(~is_training)
    min_score = float(ratings.STARS[0])
    max_score = float(ratings.STARS[-1])
    if examples.isEmpty():
        predictions = to_predict.withColumn(
            "prediction", F.lit((min_score + max_score) / 2)
        )
    else:
        regression = LinearRegression(
            regParam=0.01, standardization=False, maxIter=ITERATIONS
        )
        predictions = _fit(regression, examples, F.col("score")).transform(
            with_features(to_predict)
        )
    is_mismatch = ratings.is_valid("score") & (
        F.abs(F.col("score") - F.col("predicted_score")) >= mismatch_stars
    )
    clamped_score = F.least(
        F.greatest("prediction", F.lit(min_score)), F.lit(max_score)
    )
    scored = predictions.select(
        "reviewId", "app_id", "score", clamped_score.alias("predicted_score")
    )
    return scored.withColumn("mismatch", is_mismatch.eqNullSafe(True))
