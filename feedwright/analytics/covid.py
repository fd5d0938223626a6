"""Business offerings, closures and review trends during COVID."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strict_json
from feedwright.functions.text import folded, list_entries
from feedwright.functions.times import (
    MICROS_PER_DAY,
    closed_until,
    units_since_epoch,
    review_date,
)
from feedwright.functions.values import parse_boolean, rating, says_something
from feedwright.operators.current import deduplicate, deduplicate_by_id
from feedwright.operators.ranking import MESSAGE_VERSION_COLUMNS, latest_per_key
from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.scratch import snapshot
from feedwright.sources.inline import inline_rows

PRE_COVID_PERIOD = (date(2019, 3, 15), date(2019, 7, 31))
COVID_PERIOD = (date(2020, 3, 15), date(2020, 7, 31))

_NEVER = 2**62


def _delivery_status(notices: DataFrame) -> DataFrame:
    """Return `delivers` per business with a notice: true if any notice is true, else false if any is false."""
    return notices.groupBy("business_id").agg(
        F.max(parse_boolean("delivery_or_takeout")).alias("delivers"),
        F.lit(True).alias("reports"),
    )


def count_offerings(notices: DataFrame) -> DataFrame:
    """Count distinct businesses per "highlight" in the JSON array `highlights` and per virtual "service"."""
    business_notices = notices.where("business_id IS NOT NULL")
    offer_exprs = {
        "highlight": F.expr(strict_json.extract_strings("highlights", "identifier")),
        "service": F.filter(
            list_entries("Virtual_Services_Offered", ";"), says_something
        ),
    }
    offers_by_kind = {
        kind: business_notices.select("business_id", F.explode(entries).alias("offer"))
        for kind, entries in offer_exprs.items()
    }
    return (
        union_with_labels("kind", offers_by_kind)
        .groupBy("kind", "offer")
        .agg(F.expr("count(DISTINCT business_id) AS businesses"))
    )


def delivery_adoption(businesses: DataFrame, notices: DataFrame) -> DataFrame:
    """By city, by state and in all: the businesses, those with a notice, and those that offer delivery or takeout."""
    listings = deduplicate_by_id(
        businesses, "business_id", "state", folded("city").alias("city")
    )
    grand_total_placeholder = inline_rows(
        businesses.sparkSession, [(None,)], "business_id STRING"
    )
    return (
        union_by_name(
            [
                listings.join(_delivery_status(notices), "business_id", "left"),
                grand_total_placeholder,
            ]
        )
        .rollup("state", "city")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level"
            ),
            F.expr("count(business_id) AS businesses"),
            F.expr("count(reports) AS reporting"),
            F.expr("count_if(delivers) AS delivering"),
        )
        .where("businesses > 0 OR level = 'all'")
        .selectExpr(
            "level",
            "* EXCEPT (level)",
            "try_divide(delivering, reporting) AS delivering_share",
        )
    )


def review_impact(
    businesses: DataFrame,
    notices: DataFrame,
    reviews: DataFrame,
    before: tuple[date, date] = PRE_COVID_PERIOD,
    during: tuple[date, date] = COVID_PERIOD,
) -> DataFrame:
    """Compare review volume and average stars in two periods, by state and delivery status ("yes", "no", "unknown")."""
    periods = {"before": before, "during": during}
    flagged_reviews = reviews.withColumn("day", review_date()).withColumns(
        {
            name: F.col("day").between(*date_range)
            for name, date_range in periods.items()
        }
    )
    business_stats = (
        deduplicate(
            flagged_reviews.where("before OR during"),
            "review_id",
            "business_id",
            rating().alias("rating"),
            *periods,
        )
        .groupBy("business_id")
        .agg(
            *(
                F.expr(
                    f"struct(count_if({name}) AS reviews, count(rating) FILTER (WHERE {name}) AS rated, "
                    f"sum(rating) FILTER (WHERE {name}) AS stars) AS {name}"
                )
                for name in periods
            )
        )
    )
    return (
        deduplicate_by_id(businesses, "business_id", "state")
        .join(_delivery_status(notices), "business_id", "left")
        .join(business_stats, "business_id", "left")
        .withColumn(
            "delivery",
            F.expr(
                "CASE delivers WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END"
            ),
        )
        .groupBy("state", "delivery")
        .agg(
            F.expr("count(*) AS businesses"),
            *(
                F.expr(f"coalesce(sum({name}.reviews), 0) AS reviews_{name}")
                for name in periods
            ),
            *(
                F.expr(
                    f"try_divide(sum({name}.stars), sum({name}.rated)) AS stars_{name}"
                )
                for name in periods
            ),
        )
        .withColumn("volume_ratio", F.try_divide("reviews_during", "reviews_before"))
    )


def daily_closures(notices: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count the `businesses` that have reported to date and how many are `closed`, per `state` and day with a notice.

    A business is closed if its latest notice has a closure extending past that day. `newly_closed` and `reopened`
    are relative to the previous report day. To avoid a row per business per day, each notice emits one delta on its
    own day and at most one when its closure expires. State totals are running sums of those deltas.
    """
    dated_notices = notices.where("business_id IS NOT NULL").select(
        "business_id",
        *MESSAGE_VERSION_COLUMNS,
        units_since_epoch("published_at", MICROS_PER_DAY).alias("day"),
        (closed_until() - F.expr("INTERVAL 1 MICROSECOND")).alias("last_closed"),
    )
    daily_notices = latest_per_key(
        dated_notices, ["business_id", "day"], MESSAGE_VERSION_COLUMNS
    ).select(
        "business_id",
        "day",
        F.greatest("day", units_since_epoch("last_closed", MICROS_PER_DAY)).alias(
            "open_from"
        ),
    )
    daily_notices = snapshot(daily_notices)
    report_days = F.lit(
        sorted(row.day for row in daily_notices.select("day").distinct().collect())
    ).cast("array<long>")

    def first_report_day_on_or_after(day_col: str) -> Column:
        return F.array_min(
            F.filter(report_days, lambda report_day: report_day >= F.col(day_col))
        )

    # Each business or state has at most one row per day, so the number of days bounds both windows' partitions.
    business_window = "OVER (PARTITION BY business_id ORDER BY day)"
    status_intervals = (
        daily_notices.join(
            deduplicate(businesses, "business_id", "state"), "business_id", "left"
        )
        .withColumn("runs_out", first_report_day_on_or_after("open_from"))
        .selectExpr(
            "*",
            f"lag(day) {business_window} IS NULL AS is_first",
            "open_from > day AS is_closed",
            f"lag(coalesce(runs_out, {_NEVER})) {business_window} >= day AS was_closed",
            f"coalesce(lead(day) {business_window}, {_NEVER}) AS next_day",
        )
        .fillna({"was_closed": False})
    )
    deltas = status_intervals.selectExpr(
        "state",
        """stack(2, day, is_first, is_closed AND NOT was_closed, was_closed AND NOT is_closed,
            if(is_closed AND runs_out < next_day, runs_out, NULL), false, false, true)
            AS (day, joins, closes, opens)""",
    )
    state_window = "OVER (PARTITION BY state ORDER BY day)"
    running_totals = (
        deltas.where("day IS NOT NULL")
        .groupBy("state", "day")
        .agg(
            *(
                F.count_if(delta_col).alias(delta_col)
                for delta_col in ("joins", "closes", "opens")
            )
        )
        .selectExpr(
            "*",
            f"sum(joins) {state_window} AS businesses",
            f"sum(closes - opens) {state_window} AS closed",
            f"coalesce(lead(day) {state_window}, {_NEVER}) AS next_day",
        )
    )
    effective_days = F.filter(
        report_days,
        lambda report_day: (report_day >= F.col("day"))
        & (report_day < F.col("next_day")),
    )
    return running_totals.withColumn("reported", F.explode(effective_days)).selectExpr(
        "date_from_unix_date(int(reported)) AS report_day",
        "state",
        "businesses",
        "closed",
        "if(reported = day, closes, 0) AS newly_closed",
        "if(reported = day, opens, 0) AS reopened",
    )
