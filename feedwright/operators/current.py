"""Deduplicate redelivered records and resolve updated ones to their latest version."""

from pyspark.sql import Column, DataFrame

from feedwright.operators.ranking import LINE_VERSION_COLUMNS, latest_per_key


def deduplicate(stored: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, the first of which is the id, and drop exact duplicates to leave one row per id.

    Retried loads leave exact duplicates in an append-only table. Columns are pruned first, so large text columns
    that a report does not need are neither read nor shuffled.
    """
    return stored.select(*columns).distinct()


def deduplicate_by_id(stored: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Like `deduplicate`, but partitioned and sorted by the id alone, so a join on the id needs no extra shuffle."""
    return stored.select(key, *columns).dropDuplicates([key])


def current_records(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming record for each `key`, falling back to its stored row.

    The result has the stored columns plus the `landed_at` and `line_id` of the selected record. These are null for
    a stored row that lacks them, and such a row is treated as older than any incoming record.
    """
    columns = list(dict.fromkeys([*stored.columns, *LINE_VERSION_COLUMNS]))
    return latest_per_key(
        incoming.select(*columns).unionByName(stored, allowMissingColumns=True),
        [key],
        LINE_VERSION_COLUMNS,
    )


def new_records(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming record for each `key` that is not already stored."""
    return latest_per_key(incoming, [key], LINE_VERSION_COLUMNS).join(
        deduplicate(stored, key), key, "left_anti"
    )
