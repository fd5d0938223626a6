"""Schema drift detection and schema discovery for raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strict_json
from feedwright.operators.records import decode_messages, parse_records
from feedwright.scratch import checkpoint_eagerly
from feedwright.sources.inline import inline_rows
from feedwright.specs import RecordSpec


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those that are exactly one strict JSON object, without validating against a spec."""
    return parse_records(decode_messages(lines, "line")).where("fault IS NULL")


def detect_key_drift(lines: DataFrame, specs: list[RecordSpec]) -> DataFrame:
    """Count, per `feed`, the objects in which each observed or declared top-level key is present, absent or null.

    `lines` must have a `feed` column with the name of each line's spec.
    """
    # Add a null sentinel key to every object; its count is the total number of objects in the feed.
    exploded_keys = _parse_json_objects(lines).withColumn(
        "json_key", F.expr("explode(array_append(array_distinct(json_keys), NULL))")
    )
    key_stats = checkpoint_eagerly(
        exploded_keys.groupBy("feed", "json_key").agg(
            F.expr("count(*) AS present"),
            F.expr(
                f"count_if({strict_json.member('json_key')} IS NULL) AS null_values"
            ),
            F.expr("min(landed_at) AS first_seen"),
            F.expr("max(landed_at) AS last_seen"),
        )
    )
    feed_totals = key_stats.where("json_key IS NULL").selectExpr(
        "feed", "present AS objects"
    )
    declared_rows = [(spec.name, key, True) for spec in specs for key in spec.keys]
    declared_keys = inline_rows(
        lines.sparkSession,
        declared_rows,
        "feed STRING, json_key STRING, declared BOOLEAN",
    )
    return (
        key_stats.where("json_key IS NOT NULL")
        .join(declared_keys, ["feed", "json_key"], "full")
        .join(F.broadcast(feed_totals), "feed", "left")
        .fillna({"declared": False, "present": 0, "null_values": 0, "objects": 0})
        .withColumn("absent", F.expr("objects - present"))
        .select(
            "feed",
            "json_key",
            "declared",
            "present",
            "absent",
            "null_values",
            "first_seen",
            "last_seen",
        )
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Return each `json_path` and `json_type` in the objects, with its `occurrences` and number of `lines`.

    Each line is traversed within its own row, so only the counts are shuffled.
    """
    paths = decode_messages(lines.select("line"), "line").selectExpr(
        f"explode_outer(array({strict_json.typed_paths('raw')})) AS paths"
    )
    stacked_paths = paths.selectExpr(
        "stack(2, paths, false, array_distinct(paths), true) AS (paths, once_a_line)"
    )
    return (
        stacked_paths.selectExpr("inline(paths)", "once_a_line")
        .groupBy("json_path", "json_type")
        .agg(
            F.expr("count_if(NOT once_a_line) AS occurrences"),
            F.expr("count_if(once_a_line) AS lines"),
        )
    )
