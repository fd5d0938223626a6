"""Recover records from lines that are not a single valid JSON object."""

from pyspark.sql import DataFrame

from feedwright.functions.mending import repair_json_objects
from feedwright.operators.records import classify
from feedwright.specs import RecordSpec


def salvage_lines(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return one row per object extracted from a malformed or non-object line, or a single row if none is found.

    `piece` numbers the objects within a line and `repair` names the repair applied. `status` is

    - "recovered" if the object is complete and passes validation,
    - "partial" if it was truncated and passes validation with nulls for the missing fields,
    - "lost" otherwise, with the reason in `error`.

    Unless the status is "lost", `salvaged_line` is valid input for the batch load. Missing values are never imputed.
    """
    malformed_lines = (
        classify(lines, spec, keep=["line"])
        .where("error_kind IN ('malformed_json', 'not_object')")
        .selectExpr("line_id", "file_path", "error AS original_error", "line")
    )
    return classify(
        repair_json_objects(malformed_lines, spec.keys), spec, keep=["line"]
    ).selectExpr(
        "line_id",
        "piece",
        "file_path",
        "repair",
        "if(error IS NOT NULL, 'lost', if(repair = 'cut_short', 'partial', 'recovered')) AS status",
        "if(repair IS NULL, original_error, error) AS error",
        f"if(error IS NULL, {spec.id_column}, NULL) AS record_id",
        "if(error IS NULL, line, NULL) AS salvaged_line",
    )
