"""Estimate the probability that a listed business has permanently closed."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import category_list
from feedwright.functions.values import rating
from feedwright.operators.current import deduplicate
from feedwright.scratch import checkpoint_eagerly
from feedwright.specs import WEEKDAYS


def _feature_columns() -> list[Column]:
    """Return features for business activity and listing completeness. Nulls become 0, and `is_open` is never used."""
    hours_columns = ", ".join(f"hours.{day}" for day in WEEKDAYS)
    features = [
        rating() - 3.5,
        F.log1p(F.greatest("review_count", F.lit(0))),
        F.isnull("review_count"),
        F.isnull("hours"),
        F.expr(f"size(array_compact(array({hours_columns})))"),
        F.isnull("address"),
        F.log1p(F.array_size(category_list())),
    ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def predict_closed(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `closed_probability` to `listings` using a logistic regression fitted on the businesses in `training`."""
    features = _feature_columns()
    valid = training.where("is_open IN (0, 1)")
    labelled = deduplicate(
        valid,
        "business_id",
        F.array(*features).alias("signals"),
        F.expr("1 - is_open AS label"),
    )
    examples = checkpoint_eagerly(
        labelled.select("label", array_to_vector(F.col("signals")).alias("features"))
    )
    num_examples, num_closed = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).collect()[0]
    if num_closed in (0, num_examples):
        return listings.withColumn(
            "closed_probability", F.lit((num_closed + 1) / (num_examples + 2))
        )

    # With so few features, iteratively reweighted least squares needs far fewer passes than gradient-based solvers.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        examples
    )
    log_odds = sum(
        (
            coef * feature
            for coef, feature in zip(model.coefficients.tolist(), features)
        ),
        model.intercept,
    )
    return listings.withColumn("closed_probability", 1 / (1 + F.exp(-log_odds)))
