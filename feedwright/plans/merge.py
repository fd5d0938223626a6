"""Loads that treat a repeated ID as an update: upserts, version history and field-level diffs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import leaves
from feedwright.functions.sql import identifier, identifiers, literal
from feedwright.operators.current import deduplicate_by_id
from feedwright.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_preceding,
)
from feedwright.operators.ranking import LINE_VERSION_COLUMNS, latest_per_key
from feedwright.operators.records import accepted, classify
from feedwright.operators.stack import union_by_name
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors
from feedwright.scratch import cached
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import RecordSpec, resolve_spec_for_table

_SOURCE_VERSION_COLUMNS = ("source_landed_at", "source_line_id")
_METADATA_COLUMNS = {
    "source_landed_at": "TIMESTAMP",
    "source_line_id": "BIGINT",
    "action": "STRING",
}


def upsert_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
    spec: RecordSpec | None = None,
) -> None:
    """Upsert `lines` (`line_id`, `landed_at`, `line`) into `table`, keeping one row per ID.

    The latest line for an ID replaces the whole row, including with nulls. Its version is stored in `source_landed_at`
    and `source_line_id`, so loads can be replayed or run out of order. A row appended by a plain load is ordered
    just after the last line merged for its ID; if there are several, the most recently written is used. `action`
    records the result of the last merge that included the ID: "inserted", "updated" or "unchanged".

    After the first merge, only buckets containing an incoming or appended ID are rewritten.
    """
    spec = spec or resolve_spec_for_table(table)
    warehouse.create(table, spec.schema)
    with cached(
        classify(lines.select(*LINE_VERSION_COLUMNS, "line"), spec)
    ) as classified:
        warehouse.merge(
            _get_latest_records(accepted(classified), spec),
            table,
            spec.id_column,
            partial(_merge_records, spec),
        )
        append_errors(warehouse, classified, error_table)


def _record_struct_sql(spec: RecordSpec) -> str:
    return f"struct({identifiers(spec.columns)})"


def _get_latest_records(incoming: DataFrame, spec: RecordSpec) -> DataFrame:
    latest_records = latest_per_key(incoming, [spec.id_column], LINE_VERSION_COLUMNS)
    return latest_records.selectExpr(
        identifier(spec.id_column),
        f"{_record_struct_sql(spec)} AS new",
        *LINE_VERSION_COLUMNS,
    )


def _merge_records(spec: RecordSpec, stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Merge `newest` into `stored`. Columns outside the spec keep their values unless the row is replaced."""
    extra_columns = [
        column
        for column in stored.columns
        if column not in (*spec.columns, *_METADATA_COLUMNS)
    ]
    missing_metadata = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _METADATA_COLUMNS.items()
        if name not in stored.columns
    }
    recency_struct_sql = f"""struct(
        action IS NULL, _metadata.file_modification_time,
        {_record_struct_sql(spec)} AS old, struct({identifiers(["action", *extra_columns])}) AS rest)"""
    current = (
        stored.withColumns(missing_metadata)
        .groupBy(spec.id_column)
        .agg(
            F.expr(f"max({recency_struct_sql}) AS last"),
            F.max(F.struct(*_SOURCE_VERSION_COLUMNS)).alias("source"),
        )
        .select(spec.id_column, "last.old", "last.rest", "source.*")
    )
    # Null struct fields sort first, so a missing line is never newer, and any line replaces a row with no source version.
    is_newer = "(landed_at, line_id) > (source_landed_at, source_line_id)"
    action_sql = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN coalesce(rest.action, 'unchanged')
        ELSE if({is_newer} AND new != old, 'updated', 'unchanged') END"""
    return (
        current.join(newest, spec.id_column, "full")
        .selectExpr(
            f"if({is_newer}, new, old) AS record",
            f"if({is_newer}, NULL, rest) AS rest",
            f"if({is_newer}, landed_at, source_landed_at) AS source_landed_at",
            f"if({is_newer}, line_id, source_line_id) AS source_line_id",
            f"{action_sql} AS action",
        )
        .select(
            "record.*",
            *(f"rest.{identifier(column)}" for column in extra_columns),
            *_METADATA_COLUMNS,
        )
    )


def build_version_history(
    stored: DataFrame, incoming: DataFrame, spec: RecordSpec
) -> DataFrame:
    """Build an SCD Type 2 history: each record's versions, numbered from 1, with all columns and a validity interval.

    The stored row is the first version and has a null `valid_from`. An accepted line starts a new version if it
    differs from the previous entry, so reverting to earlier values also creates a version.
    """
    key = identifier(spec.id_column)
    entries = union_by_name(
        [
            incoming.selectExpr(
                f"{key} AS id",
                f"{_record_struct_sql(spec)} AS record",
                *LINE_VERSION_COLUMNS,
            ),
            stored.distinct().selectExpr(
                f"{key} AS id", f"{_record_struct_sql(spec)} AS record"
            ),
        ]
    )
    versions = (
        OrderedGroups.of(entries, ["id"], LINE_VERSION_COLUMNS)
        .scan(before=previous_non_null("record"))
        .where("NOT record <=> before")
        .scan(earlier_versions=sum_preceding("1"), valid_to=next_non_null("landed_at"))
    )
    return versions.rows.selectExpr(
        "record.*",
        "int(earlier_versions + 1) AS version",
        "line_id AS source_line_id",
        "landed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def find_field_changes(
    stored: DataFrame, incoming: DataFrame, spec: RecordSpec
) -> DataFrame:
    """Compare each stored record with its latest accepted line and return one row per changed `field`."""
    join_key = spec.id_column
    old_records = deduplicate_by_id(stored, *spec.columns).selectExpr(
        identifier(join_key), f"{_record_struct_sql(spec)} AS old"
    )
    comparisons_sql = ", ".join(
        f"struct({literal(leaf.name)} AS field, {leaf.text('old')} AS old_text, {leaf.text('new')} AS new_text, "
        f"{leaf.number('old')} AS old_number, {leaf.number('new')} AS new_number, "
        f"{leaf.value('old')} <=> {leaf.value('new')} AS same)"
        for leaf in leaves(spec.schema)
    )
    changed_records = old_records.join(
        _get_latest_records(incoming, spec), join_key
    ).where("old != new")
    return (
        changed_records.select(join_key, F.expr(f"inline(array({comparisons_sql}))"))
        .where("NOT same")
        .drop("same")
    )
