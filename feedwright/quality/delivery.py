"""Delivery checks for duplicate, missing and late input data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    utc_day,
    units_since_epoch,
    review_timestamp,
)
from feedwright.operators.lookup import lookup_join
from feedwright.operators.ordered import (
    OrderedGroups,
    max_preceding,
    sum_preceding,
    sum_excluding_current,
)
from feedwright.scratch import checkpoint_eagerly

# Reduce each of the eight digest chunks to 24 bits so that a sum over half a trillion lines still fits in 64 bits.
_DIGEST_SUMS = ", ".join(
    f"sum(shiftright(hash(substr(digest, {start}, 8)), 8))" for start in range(1, 64, 8)
)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same multiset of lines as an earlier file in the same `feed`.

    A file's fingerprint is its line count plus the sums of 192 bits derived from each line's SHA-256 digest. Sums are
    order-independent and support partial aggregation, so no text is shuffled and no file has to fit in one task.
    """
    fingerprints = checkpoint_eagerly(
        lines.withColumn("digest", F.sha2("line", 256))
        .groupBy("feed", "file_path")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"array({_DIGEST_SUMS}) AS fingerprint"),
            F.expr("min(landed_at) AS landed_at"),
        )
    )
    join_keys = ["feed", "lines", "fingerprint"]
    originals = fingerprints.groupBy(*join_keys).agg(
        F.expr("min(struct(landed_at, file_path)).file_path AS original_path")
    )
    return (
        lookup_join(fingerprints, originals, join_keys, by=["file_path"])
        .where("file_path != original_path")
        .select("feed", "file_path", "original_path", "lines")
    )


def reconcile_lines_with_messages(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare the number of `lines` with the number of distinct `messages` for each distinct line text.

    The status is "lost" if no message matches and "short" if too few do. One trailing line feed in a payload is
    ignored. The join key is the SHA-256 digest, so the text itself is never shuffled.
    """
    trimmed_payload_sql = (
        "if(endswith(payload, X'0A'), substr(payload, 1, length(payload) - 1), payload)"
    )
    message_counts = (
        messages.where("payload IS NOT NULL")
        .selectExpr("message_id", f"unhex(sha2({trimmed_payload_sql}, 256)) AS digest")
        .groupBy("digest")
        .agg(F.expr("count(DISTINCT message_id) AS messages"))
    )
    line_counts = lines.groupBy(F.expr("unhex(sha2(line, 256)) AS digest")).agg(
        F.expr("min(line_id) AS first_line_id"), F.expr("count(*) AS lines")
    )
    return line_counts.join(message_counts, "digest", "left").selectExpr(
        "first_line_id",
        "lines",
        "coalesce(messages, 0) AS messages",
        "CASE WHEN messages IS NULL THEN 'lost' WHEN messages < lines THEN 'short' ELSE 'delivered' END AS status",
    )


def compute_arrival_lag(reviews: DataFrame) -> DataFrame:
    """Summarize the lag in seconds between event time and arrival of accepted review lines, per landing day.

    The median and 95th percentile are exact: they are read from a cumulative count over the distinct lag values,
    with high-volume days distributed across multiple tasks.
    """
    lag = units_since_epoch("landed_at", MICROS_PER_SECOND) - F.unix_seconds(
        review_timestamp()
    )
    lag_counts = (
        reviews.groupBy(utc_day("landed_at").alias("landing_day"), lag.alias("lag"))
        .agg(F.expr("count(*) AS lines"))
        .withColumn("dated", F.expr("if(lag IS NULL, 0, lines)"))
    )
    ranked = OrderedGroups.of(lag_counts, ["landing_day"], ["lag"]).scan(
        below=sum_preceding("dated"), others=sum_excluding_current("dated")
    )

    def percentile_sql(percentile: int) -> str:
        return f"min(if((below + dated) * 100 >= (others + dated) * {percentile}, lag, NULL))"

    return ranked.rows.groupBy("landing_day").agg(
        F.expr("sum(lines) AS reviews"),
        F.expr("sum(lines - dated) AS undated"),
        F.expr("sum(if(lag < 0, lines, 0)) AS early"),
        F.expr(
            f"sum(if(lag > {MICROS_PER_DAY // MICROS_PER_SECOND}, lines, 0)) AS late"
        ),
        F.expr(f"{percentile_sql(50)} AS median_lag_s"),
        F.expr(f"{percentile_sql(95)} AS p95_lag_s"),
        F.expr("max(lag) AS max_lag_s"),
    )


def compute_message_lateness(messages: DataFrame) -> DataFrame:
    """Summarize, per publish day, how far messages lag behind the latest publish time seen before they arrived.

    This is the delay a watermark must allow. The running maximum over the whole topic is computed in ranges to
    avoid moving all rows through a single task.
    """
    arrivals = messages.select("message_id", "published_at").distinct()
    with_running_max = OrderedGroups.of(arrivals, keys=[], order=["message_id"]).scan(
        newest=max_preceding("published_at")
    )
    with_lateness = with_running_max.rows.withColumn(
        "behind", F.expr("greatest(unix_micros(newest) - unix_micros(published_at), 0)")
    )
    return with_lateness.groupBy(utc_day("published_at").alias("publish_day")).agg(
        F.expr("count(*) AS messages"),
        F.expr(f"count_if(behind > {MICROS_PER_MINUTE}) AS over_minute"),
        F.expr(f"count_if(behind > {MICROS_PER_HOUR}) AS over_hour"),
        F.expr(f"count_if(behind > {MICROS_PER_DAY}) AS over_day"),
        F.expr("max(behind) DIV 1000 AS max_lateness_ms"),
    )
