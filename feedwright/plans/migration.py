"""Promote a feed's extra JSON keys to typed columns in an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier, identifiers
from feedwright.functions.strict_json import may_have_key
from feedwright.operators.ordered import OrderedGroups, sum_preceding
from feedwright.operators.records import accepted, classify
from feedwright.operators.stack import union_by_name
from feedwright.scratch import checkpoint_eagerly
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import TYPE_MISMATCH_MARKER, Field, RecordSpec


def promote_keys_to_columns(
    warehouse: Warehouse,
    table: str,
    archived_lines: DataFrame,
    spec: RecordSpec,
    fields: Sequence[Field],
) -> RecordSpec:
    """Add `fields` to `table`, backfill them, and return the extended spec to use for subsequent loads.

    `spec` and `archived_lines` (`line_id`, `line`) are the table's original spec and input. Rows do not reference
    their source lines, so they are matched one-to-one to lines with identical values. Duplicate rows are
    interchangeable, so the pairing among them does not matter. Unmatched rows get nulls, and unmatched lines are
    ignored. Columns that already exist are skipped, so the migration is idempotent.
    """
    extended_spec = spec.promoted(fields)
    stored = warehouse.read(table)
    new_columns = [
        field.column for field in fields if field.column not in stored.columns
    ]
    if not new_columns:
        return extended_spec

    match_columns_sql = identifiers(
        field.column
        for field in extended_spec.fields
        if field.column not in new_columns
    )
    digest = F.expr(
        f"unhex(sha2(to_json(struct({match_columns_sql})), 256)) AS _digest"
    )
    may_have_optional_key = may_have_key(
        "string(line)", [field.key for field in extended_spec.fields if field.optional]
    )
    backfill_records = accepted(
        classify(
            archived_lines.select("line_id", "line").where(may_have_optional_key),
            extended_spec,
        )
    ).where(
        " OR ".join(
            [
                TYPE_MISMATCH_MARKER,
                *(f"{identifier(column)} IS NOT NULL" for column in new_columns),
            ]
        )
    )
    new_values = F.expr(
        f"struct({identifiers([*new_columns, TYPE_MISMATCH_MARKER])}) AS _new"
    )
    backfill_values = backfill_records.select(
        digest, F.col("line_id").alias("_place"), new_values
    )
    # Checkpoint so that `_place`, the generated join key for the backfill, stays stable across reads.
    indexed_rows = checkpoint_eagerly(
        stored.select("*", digest, F.monotonically_increasing_id().alias("_place"))
    )
    joined = indexed_rows.join(
        _match_backfill_values(
            indexed_rows.select("_digest", "_place"), backfill_values
        ),
        "_place",
        "left",
    )

    type_mismatch_sql = f"coalesce(_new.{TYPE_MISMATCH_MARKER}, {TYPE_MISMATCH_MARKER if TYPE_MISMATCH_MARKER in stored.columns else 'false'}) AS {TYPE_MISMATCH_MARKER}"
    existing_columns = [
        identifier(column)
        for column in stored.columns
        if column != TYPE_MISMATCH_MARKER
    ]
    warehouse.replace(
        joined.selectExpr(
            *existing_columns,
            *(f"_new.{identifier(column)}" for column in new_columns),
            type_mismatch_sql,
        ),
        table,
    )
    return extended_spec


def _match_backfill_values(rows: DataFrame, backfill_values: DataFrame) -> DataFrame:
    """Match the nth row to the nth line per `_digest`, returning the row's `_place` and line's `_new` for each match."""
    combined = union_by_name([backfill_values, rows]).withColumn(
        "_is_row", F.isnull("_new")
    )
    digest_groups = OrderedGroups.of(combined, ["_digest"], ["_is_row", "_place"])
    running_counts = digest_groups.scan(
        _lines=sum_preceding("int(NOT _is_row)"), _rows=sum_preceding("int(_is_row)")
    ).rows
    return (
        running_counts.where("NOT _is_row OR _rows < _lines")
        .withColumn("_copy", F.expr("if(_is_row, _rows, _lines)"))
        .withColumn(
            "_new", F.expr("first(_new, true) OVER (PARTITION BY _digest, _copy)")
        )
        .where("_is_row")
        .select("_place", "_new")
    )
