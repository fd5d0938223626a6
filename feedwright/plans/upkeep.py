"""Table maintenance: deduplicate rows, partition reviews by month, and export tables as reloadable JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier, literal
from feedwright.functions.times import review_timestamp
from feedwright.operators.records import accepted, classify, filter_rejected
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors
from feedwright.scratch import cached
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import read_lines, write_lines
from feedwright.specs import NUMBER, REVIEW, RecordSpec

# JSON allows these line breaks unescaped in strings, but some line readers split on them.
_UNICODE_LINE_BREAKS = ("\u0085", "\u2028", "\u2029")


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Deduplicate `table`, storing in `copies` the number of times each row occurred before this rewrite."""
    rows = warehouse.read(table).drop("copies")
    warehouse.replace(
        rows.groupBy(*rows.columns).agg(F.expr("count(*) AS copies")), table
    )


def append_by_month(warehouse: Warehouse, reviews: DataFrame, table: str) -> None:
    """Append reviews to a table partitioned by `review_month`, using "unknown" for missing or invalid dates.

    Late-arriving reviews add new files to their month's partition; existing files are never rewritten. Rebalancing
    avoids small files and splits months that are too large for one task.
    """
    timestamped_reviews = reviews.select(
        *REVIEW.columns, review_timestamp().alias("written_at")
    )
    reviews_with_month = timestamped_reviews.selectExpr(
        "*", "if(written_at IS NULL, 'unknown', substr(date, 1, 7)) AS review_month"
    )
    warehouse.append(
        reviews_with_month.hint("rebalance", "review_month"),
        table,
        partition_by=["review_month"],
    )


def load_by_month(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> None:
    """Load review lines into a month-partitioned table using `append_by_month`."""
    with cached(classify(lines.select("line"), REVIEW)) as classified:
        append_by_month(warehouse, accepted(classified), table)
        append_errors(warehouse, classified, error_table)


def export_json_lines(
    records: DataFrame, spec: RecordSpec, output_dir: str
) -> DataFrame:
    """Export distinct records as JSON Lines to a new directory and verify that the files can be reloaded.

    Every key is written, even if its value is null. NaN and infinity become null because JSON cannot represent them.
    Returns the exported lines after reading and parsing them, including `line` and `json_values`.
    """
    struct_args = []
    for field in spec.fields:
        value = identifier(field.column)
        if field.type == NUMBER:
            value = f"if(abs({value}) < double('Infinity'), {value}, NULL)"
        struct_args.append(f"{literal(field.key)}, {value}")
    line = F.to_json(
        F.expr(f"named_struct({', '.join(struct_args)})"), {"ignoreNullFields": "false"}
    )
    for line_break in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(line_break), F.lit(f"\\u{ord(line_break):04x}"))
    write_lines(
        records.select(*spec.columns).distinct().select(line.alias("line")), output_dir
    )

    exported_records = classify(
        read_lines(records.sparkSession, output_dir), spec, keep=["line", "json_values"]
    )
    if rejected_count := filter_rejected(exported_records).count():
        raise RuntimeError(f"{rejected_count} lines in {output_dir} would not load")
    return accepted(exported_records)
