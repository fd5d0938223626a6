"""Parse raw lines and payloads into typed records, tagging invalid ones with a rejection reason.

`classify` chains five steps. Each adds columns and may set `fault`, a struct of `error_kind` and `error`; only the
first error is kept. No step drops rows, shuffles or calls Python, so all work in both batch and streaming queries.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions import strict_json
from feedwright.functions.sql import identifier, identifiers, literal
from feedwright.specs import (
    TYPE_MISMATCH_MARKER,
    NUMBER,
    TEXT,
    WHOLE_NUMBER,
    Field,
    RecordSpec,
)

RecordError = tuple[str, str]

INVALID_UTF8: RecordError = ("invalid_utf8", "invalid UTF-8")
MALFORMED_JSON: RecordError = ("malformed_json", "malformed JSON")
NOT_OBJECT: RecordError = ("not_object", "not a JSON object")

# JSON's number grammar. A cast alone would also accept " 7", "+7", "0x1p3" and "NaN".
_NUMBER_PATTERNS = {
    WHOLE_NUMBER: r"\A-?(0|[1-9]\d*)\z",
    NUMBER: r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z",
}


def _missing_key_error(field: Field) -> RecordError:
    return "missing_key", f"'{field.key}'"


def _required_null_error(field: Field) -> RecordError:
    return "required_null", f"required field is null: {field.column}"


def _type_mismatch_error(field: Field) -> RecordError:
    return "type_mismatch", f"type mismatch: {field.column}"


def list_possible_errors(spec: RecordSpec) -> list[RecordError]:
    """Return every (kind, message) pair with which a record of `spec` can be rejected."""
    return [
        INVALID_UTF8,
        MALFORMED_JSON,
        NOT_OBJECT,
        *(_missing_key_error(field) for field in spec.fields),
        *(_required_null_error(field) for field in spec.fields if field.required),
        *(_type_mismatch_error(field) for field in spec.fields if field.type != TEXT),
    ]


def _error_struct_sql(error: RecordError) -> str:
    kind, message = error
    return f"struct({literal(kind)} AS error_kind, {literal(message)} AS error)"


def _with_error(records: DataFrame, error_sql: str) -> DataFrame:
    return records.selectExpr(
        "* EXCEPT (fault)", f"coalesce(fault, {error_sql}) AS fault"
    )


def _apply_validation_rules(
    records: DataFrame, rules: Iterable[tuple[str, RecordError]]
) -> DataFrame:
    """Set `fault` to the error of the first matching rule, unless the record already has an error."""
    cases = " ".join(
        f"WHEN {condition} THEN {_error_struct_sql(error)}"
        for condition, error in rules
    )
    return _with_error(records, f"CASE {cases} END")


def _expand_struct(records: DataFrame, struct_sql: str) -> DataFrame:
    """Add the fields of a struct expression as top-level columns.

    Uses a generator rather than a projection, because Spark inlines a projected expression into every later filter.
    """
    return records.selectExpr("*", f"inline_outer(array({struct_sql}))")


def decode_messages(records: DataFrame, column: str) -> DataFrame:
    """Decode `column` as strict UTF-8 into `raw`. Invalid bytes leave `raw` null and flag the record as invalid."""
    source = identifier(column)
    decoded = records.selectExpr(
        "*", f"try_validate_utf8(CAST({source} AS STRING)) AS raw", "NULL AS fault"
    )
    return _apply_validation_rules(
        decoded, [(f"raw IS NULL AND {source} IS NOT NULL", INVALID_UTF8)]
    )


def parse_records(decoded: DataFrame) -> DataFrame:
    """Parse `raw`, which must be a single strict JSON object, into `json_keys` and `json_values`."""
    parsed = _expand_struct(decoded, strict_json.parse_document("raw"))
    return _apply_validation_rules(
        parsed, [("NOT is_json", MALFORMED_JSON), ("json_keys IS NULL", NOT_OBJECT)]
    )


def project_fields(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add one string column for each field of `spec`, using the field's column name."""
    columns = (
        f"_values[{index}] AS {identifier(field.column)}"
        for index, field in enumerate(spec.fields)
    )
    extracted = parsed.selectExpr("*", f"{strict_json.members(spec.keys)} AS _values")
    return extracted.selectExpr("* EXCEPT (_values)", *columns)


def validate_required_keys(projected: DataFrame, spec: RecordSpec) -> DataFrame:
    """Flag records that are missing a non-optional key of `spec`. A key with a null value counts as present."""
    if not (expected_fields := [field for field in spec.fields if not field.optional]):
        return projected
    has_null = " OR ".join(
        f"{identifier(field.column)} IS NULL" for field in expected_fields
    )
    first_missing_key = f"get(array_except(array({', '.join(literal(field.key) for field in expected_fields)}), json_keys), 0)"
    error_entries = ", ".join(
        f"{literal(field.key)}, {_error_struct_sql(_missing_key_error(field))}"
        for field in expected_fields
    )
    return _with_error(
        projected,
        f"CASE WHEN {has_null} THEN map({error_entries})[{first_missing_key}] END",
    )


def _try_cast_sql(field: Field) -> str:
    """Build SQL that casts a numeric field or keeps a nested field's JSON string, giving null on a type mismatch."""
    column = identifier(field.column)
    if isinstance(field.type, StructType):
        return f"CASE WHEN {strict_json.is_object(column, 'raw', literal(field.key))} THEN {column} END"
    pattern = literal(_NUMBER_PATTERNS[field.type])
    return f"CASE WHEN {column} RLIKE {pattern} THEN try_cast({column} AS {field.type.simpleString()}) END"


def _typed_field_sql(field: Field, validated_column: str) -> str:
    """Build SQL for the typed column. Nested objects are parsed last, so queries that do not read them skip the cost."""
    value = (
        f"from_json({validated_column}, {literal(field.type.json())})"
        if isinstance(field.type, StructType)
        else validated_column
    )
    return f"{value} AS {identifier(field.column)}"


def enforce_schema(projected: DataFrame, spec: RecordSpec) -> DataFrame:
    """Cast the projected columns to their types, and flag null required fields and type mismatches."""
    typed_fields = {
        f"_typed_{position}": field
        for position, field in enumerate(spec.fields)
        if field.type != TEXT
    }
    null_rules = [
        (f"{identifier(field.column)} IS NULL", _required_null_error(field))
        for field in spec.fields
        if field.required
    ]
    mismatch_conditions = {
        field: f"{name} IS NULL AND {identifier(field.column)} IS NOT NULL"
        for name, field in typed_fields.items()
    }
    rules = null_rules + [
        (condition, _type_mismatch_error(field))
        for field, condition in mismatch_conditions.items()
        if not field.optional
    ]
    converted = projected.selectExpr(
        "*",
        *(f"{_try_cast_sql(field)} AS {name}" for name, field in typed_fields.items()),
    )
    validated = _apply_validation_rules(converted, rules) if rules else converted
    if spec.has_optional_fields:
        has_optional_mismatch = " OR ".join(
            [
                "false",
                *(
                    condition
                    for field, condition in mismatch_conditions.items()
                    if field.optional
                ),
            ]
        )
        validated = validated.withColumn(
            TYPE_MISMATCH_MARKER, F.expr(has_optional_mismatch)
        )
    if not typed_fields:
        return validated
    replaced_columns = identifiers(
        [*typed_fields, *(field.column for field in typed_fields.values())]
    )
    return validated.selectExpr(
        f"* EXCEPT ({replaced_columns})",
        *(_typed_field_sql(field, name) for name, field in typed_fields.items()),
    )


def apply_spec(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Validate parsed records against `spec`, adding its typed columns plus `error_kind` and `error`."""
    validated = enforce_schema(
        validate_required_keys(project_fields(parsed, spec), spec), spec
    )
    return _expand_struct(validated, "fault")


def classify(
    records: DataFrame, spec: RecordSpec, column: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the text or bytes in `column` and validate them against `spec`, returning one row per input row.

    The result has the input's other columns, the spec's typed columns, and `error_kind` and `error`, which are
    null for an accepted record. Use `keep` to also retain `column` itself, `raw`, `json_keys` or `json_values`.
    """
    validated = apply_spec(parse_records(decode_messages(records, column)), spec)
    passthrough_columns = [name for name in records.columns if name != column]
    return validated.selectExpr(
        *map(
            identifier,
            [*passthrough_columns, *keep, *spec.columns, "error_kind", "error"],
        )
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where("error IS NULL").drop("error_kind", "error")


def filter_rejected(classified: DataFrame) -> DataFrame:
    return classified.where("error IS NOT NULL")


def error_rows(classified: DataFrame) -> DataFrame:
    """Return the rows for the error table: one `error` message per rejected record."""
    return filter_rejected(classified).select("error")


def split_errors(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into accepted records and error rows. Every input row appears in exactly one of the two."""
    return accepted(classified), error_rows(classified)


def outcome() -> Column:
    """Return an `outcome` column with a classified record's `error_kind`, or "accepted" if it has none."""
    return F.expr("coalesce(error_kind, 'accepted') AS outcome")
