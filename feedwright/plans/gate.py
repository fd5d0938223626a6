"""File-level quality gate. If a file has many rejected lines, its accepted lines are likely to be wrong too."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.lookup import lookup_join
from feedwright.operators.records import accepted, classify
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors
from feedwright.scratch import cached, snapshot
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import resolve_spec_for_table


def load_audited_files(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    quarantine_table: str,
    audit_table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
    max_rejected_percent: int = 20,
) -> None:
    """Audit each file in `lines` (`line_id`, `file_path`, `line`) before loading any of its rows.

    A file whose rejection rate exceeds `max_rejected_percent` is marked "held" and all its lines are quarantined.
    Other files are loaded as usual and marked "loaded". Each file gets one row in the audit table.
    """
    spec = resolve_spec_for_table(table)
    with cached(
        classify(lines.select("line_id", "file_path", "line"), spec)
    ) as classified:
        audit = snapshot(_audit_files(classified, max_rejected_percent))
        # The audit is materialized, so Spark can broadcast a short list of held files, or else split skewed partitions.
        held_files = audit.where("status = 'held'").select("file_path")
        lines_to_load = classified.join(held_files, "file_path", "left_anti")
        warehouse.append(accepted(lines_to_load).select(*spec.columns), table)
        append_errors(warehouse, lines_to_load, error_table)
    warehouse.append(lines.join(held_files, "file_path", "left_semi"), quarantine_table)
    warehouse.append(audit, audit_table)


def _audit_files(classified: DataFrame, max_rejected_percent: int) -> DataFrame:
    """Build one audit row per file. The first rejected line is located by counting lines up to it, avoiding a sort."""
    flagged_lines = classified.selectExpr(
        "file_path", "line_id", "error IS NOT NULL AS is_bad"
    )
    first_rejected = (
        flagged_lines.where("is_bad")
        .groupBy("file_path")
        .agg(F.expr("min(line_id) AS first_bad_id"))
    )
    exceeds_threshold = f"rejected * 100 > lines * {max_rejected_percent}"
    return (
        lookup_join(flagged_lines, first_rejected, ["file_path"], by=["line_id"])
        .groupBy("file_path")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(is_bad) AS rejected"),
            F.expr("nullif(count_if(line_id <= first_bad_id), 0) AS first_bad_line"),
        )
        .selectExpr(
            "*",
            f"if({exceeds_threshold}, 'held', 'loaded') AS status",
            f"if({exceeds_threshold}, 0, lines - rejected) AS rows_loaded",
        )
    )
