"""Suggest a listing's category from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import category_list, words
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.scratch import snapshot

# Number of businesses that must share a word for it to carry as much weight as the category priors.
_PRIOR_STRENGTH = 10


def suggest_categories(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `suggested_category` to `listings` (one row per business), predicted from the words in each name.

    Uses naive Bayes, smoothing each word's category frequencies towards the category priors. The model is a table of
    word-category counts applied with a join, so there is no limit on vocabulary size or the number of categories.
    Names with no known words fall back to the most frequent category.
    """
    name_words = F.explode(F.array_distinct(words("name"))).alias("word")
    businesses = deduplicate(
        training, "business_id", "name", category_list().alias("labels")
    )
    examples = snapshot(businesses.where("size(labels) > 0"))
    labelled = examples.select("name", F.explode("labels").alias("category"))
    priors = snapshot(
        labelled.groupBy("category").agg(
            (F.count("*") / examples.count()).alias("prior")
        )
    )
    most_frequent = priors.orderBy(F.desc("prior"), "category").first()

    labelled_words = labelled.select("category", name_words)
    pair_counts = snapshot(
        labelled_words.groupBy("word", "category").agg(F.expr("count(*) AS together"))
    )
    # Decimal sums are order-independent, so identical names get the same suggestion even when scores nearly tie.
    word_weights = pair_counts.join(priors, "category").selectExpr(
        "word",
        "category",
        "prior",
        f"CAST(log1p(together / ({_PRIOR_STRENGTH} * prior)) AS DECIMAL(18, 12)) AS lift",
    )
    inputs = snapshot(listings)
    predictions = (
        lookup_join(
            inputs.select("business_id", name_words),
            word_weights,
            ["word"],
            by=["business_id"],
            how="inner",
        )
        .groupBy("business_id", "category", "prior")
        .agg(F.expr("sum(lift) + ln(prior) AS score"))
        .groupBy("business_id")
        .agg(F.expr("min_by(category, struct(-score, category)) AS category"))
    )
    fallback = F.lit(most_frequent.category if most_frequent else None)
    return inputs.join(predictions, "business_id", "left").select(
        *listings.columns, F.coalesce("category", fallback).alias("suggested_category")
    )
