"""Preserve and recover data that the fixed schemas would drop: rejected lines, misspelled keys and unknown fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import strict_json
from feedwright.functions.text import loose_key
from feedwright.operators.ordered import OrderedGroups, sum_preceding
from feedwright.operators.records import accepted, apply_spec, classify, filter_rejected
from feedwright.operators.stack import union_with_labels
from feedwright.scratch import snapshot
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID, RecordSpec


def quarantine_lines(
    warehouse: Warehouse, feeds: Mapping[RecordSpec, DataFrame], table: str
) -> None:
    """Append each rejected line to `table` with its feed, file path, `line_no`, error and `raw` text."""
    classified_by_feed = {
        spec.name: classify(lines, spec, keep=["line"]).selectExpr(
            "line_id",
            "file_path",
            "error_kind",
            "error",
            "if(error IS NULL, NULL, line) AS raw",
        )
        for spec, lines in feeds.items()
    }
    file_groups = OrderedGroups.of(
        union_with_labels("feed", classified_by_feed),
        ["feed", "file_path"],
        ["line_id"],
    )
    numbered = file_groups.scan(above=sum_preceding("1"))
    rejected_lines = filter_rejected(numbered.rows).selectExpr(
        "feed",
        "line_id",
        "file_path",
        "above + 1 AS line_no",
        "error_kind",
        "error",
        "raw",
    )
    warehouse.append(rejected_lines, table)


def append_extra_keys(
    warehouse: Warehouse, feeds: Mapping[RecordSpec, DataFrame], table: str
) -> None:
    """For each accepted line, append one row to `table` per top-level key that is not in its spec."""
    extra_keys_by_feed = {
        spec.name: _extract_extra_keys(lines, spec) for spec, lines in feeds.items()
    }
    warehouse.append(union_with_labels("feed", extra_keys_by_feed), table)


def _extract_extra_keys(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    records = accepted(classify(lines, spec, keep=["raw", "json_keys", "json_values"]))
    return records.withColumn(
        "extra_key", F.explode(F.array_except("json_keys", F.lit(spec.keys)))
    ).select(
        "line_id",
        F.col(spec.id_column).alias("record_id"),
        "extra_key",
        F.expr(strict_json.raw_member("raw", "extra_key")).alias("extra_value"),
    )


def replay_with_normalized_keys(
    warehouse: Warehouse,
    messages: DataFrame,
    table: str,
    quarantine_table: str,
    spec: RecordSpec = COVID,
) -> DataFrame:
    """Reprocess messages rejected for a missing key, ignoring case and underscores when matching keys.

    Messages that still fail validation are quarantined with their payloads. Returns one row per reprocessed
    message, with a `recovered` flag, any key that is `still_missing`, and the recovered values.
    """
    classified = classify(
        messages, spec, "payload", keep=["payload", "raw", "json_keys", "json_values"]
    )
    missing_key_messages = (
        classified.where("error_kind = 'missing_key'")
        .drop(*spec.columns, "error_kind", "error")
        .distinct()
    )
    reclassified = snapshot(
        apply_spec(_normalize_keys(missing_key_messages, spec), spec).drop(
            "raw", "json_keys", "json_values"
        )
    )

    warehouse.append(accepted(reclassified).select(*spec.columns), table)
    warehouse.append(
        filter_rejected(reclassified).drop(*spec.columns), quarantine_table
    )
    return reclassified.select(
        "message_id",
        F.expr("error IS NULL AS recovered"),
        F.expr(
            "if(error_kind = 'missing_key', substr(error, 2, length(error) - 2), NULL) AS still_missing"
        ),
        F.when(F.isnull("error"), F.struct(*spec.columns)).alias("record"),
    ).select("message_id", "recovered", "still_missing", "record.*")


def _normalize_keys(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Rename JSON keys to the spec's keys, preferring an exact match, then the first loose match in sort order."""

    def find_source_key(key: Column) -> Column:
        candidates = F.filter(
            "json_keys", lambda source_key: loose_key(source_key) == loose_key(key)
        )
        return F.when(F.array_contains("json_keys", key), key).otherwise(
            F.array_min(candidates)
        )

    key_mappings = F.transform(
        F.lit(spec.keys),
        lambda key: F.struct(key.alias("key"), find_source_key(key).alias("given")),
    )
    return parsed.withColumn(
        "found", F.filter(key_mappings, lambda entry: entry["given"].isNotNull())
    ).selectExpr(
        "* EXCEPT (found, json_keys, json_values)",
        f"transform(found.given, given -> {strict_json.member('given')}) AS json_values",
        "found.key AS json_keys",
        "NULL AS fault",
    )
