"""Predict a review's star rating from its text."""

from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import repartition_small_input
from feedwright.functions.text import word_buckets
from feedwright.functions.values import is_rated
from feedwright.operators.current import deduplicate
from feedwright.scratch import snapshot

_NEUTRAL_STARS = 3.0
_UNLIMITED_STEPS = 2**31 - 1


def predict_stars(
    training: DataFrame,
    reviews: DataFrame,
    num_buckets: int = 1 << 20,
    min_reviews: int = 5,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `predicted_stars` (1 to 5) to `reviews` using a model trained on all rated reviews in `training`.

    The model is a ridge regression on word counts, L2-normalized so that length alone does not make a prediction more
    extreme. Words are hashed into `num_buckets` buckets to bound the model size. Only buckets that appear in at least
    `min_reviews` reviews get a weight, and training runs until it converges to within `tolerance`.
    """
    rated = repartition_small_input(
        deduplicate(training.where(is_rated()), "review_id", "stars", "text")
    )
    examples = snapshot(
        rated.select("stars", word_buckets("text", num_buckets).alias("words"))
    )
    num_examples, mean_stars = examples.agg(F.count("stars"), F.avg("stars")).collect()[
        0
    ]
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="counts", vocabSize=num_buckets, minDF=min_reviews
    ).fit(examples)
    if not (vocab_size := len(vectorizer.vocabulary)):
        return reviews.withColumn(
            "predicted_stars", F.lit(mean_stars or _NEUTRAL_STARS)
        )

    def with_features(df: DataFrame) -> DataFrame:
        return Normalizer(inputCol="counts", outputCol="features").transform(
            vectorizer.transform(df)
        )

    # Regularization weakens as the number of examples grows relative to the vocabulary size.
    regression = LinearRegression(
        labelCol="stars",
        regParam=vocab_size / num_examples,
        solver="l-bfgs",
        tol=tolerance,
        maxIter=_UNLIMITED_STEPS,
    )
    model = regression.fit(with_features(examples))
    scored = model.transform(
        with_features(reviews.withColumn("words", word_buckets("text", num_buckets)))
    )
    return scored.select(
        *reviews.columns, F.expr("least(greatest(prediction, 1), 5) AS predicted_stars")
    )
