"""Record specs: the JSON keys each feed must contain and the typed columns they map to."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE_NUMBER = LongType()
NUMBER = DoubleType()
TYPE_MISMATCH_MARKER = "misfit"

# Reserved columns that validation adds alongside the record's columns.
_WORKING_COLUMNS = (
    "line",
    "payload",
    "raw",
    "is_json",
    "json_keys",
    "json_values",
    "fault",
    "error_kind",
    "error",
)


def nested_string_struct(*names: str) -> StructType:
    """Build the struct type for a nested object of nullable string fields."""
    return StructType([StructField(name, TEXT) for name in names])


@dataclass(frozen=True)
class Field:
    """A JSON field. Its key must be present; `required` also forbids a null value.

    `column` defaults to the key with spaces replaced by underscores.
    An `optional` field never fails validation: it is null if its key is missing or its value does not match its type.
    """

    key: str
    type: DataType = TEXT
    required: bool = False
    column: str = ""
    optional: bool = False

    def __post_init__(self) -> None:
        is_nested = isinstance(
            self.type, StructType
        ) and self.type == nested_string_struct(*self.type.names)
        if not is_nested and self.type not in (TEXT, WHOLE_NUMBER, NUMBER):
            raise ValueError(
                f"field {self.key!r} has the unsupported type {self.type.simpleString()}"
            )
        object.__setattr__(self, "column", self.column or self.key.replace(" ", "_"))


@dataclass(frozen=True)
class RecordSpec:
    """The fields of a record type. Field order determines column order and which validation error is reported.

    A spec with optional fields also has a `misfit` column, which flags a type mismatch in any of them.
    """

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        name_counts = Counter(
            [*_WORKING_COLUMNS, *(column.lower() for column in self.columns)]
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"spec {self.name!r} needs another column name for {', '.join(duplicates)}"
            )

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def id_column(self) -> str:
        """The entity ID column, which is always the first field."""
        return self.fields[0].column

    @property
    def schema(self) -> StructType:
        schema = StructType(
            [StructField(field.column, field.type) for field in self.fields]
        )
        return (
            schema.add(TYPE_MISMATCH_MARKER, BooleanType())
            if self.has_optional_fields
            else schema
        )

    @property
    def has_optional_fields(self) -> bool:
        return any(field.optional for field in self.fields)

    def promoted(self, fields: Iterable[Field]) -> "RecordSpec":
        """Return a copy of this spec with `fields` added as optional fields. It accepts exactly the same records."""
        optional_fields = (
            replace(field, optional=True, required=False) for field in fields
        )
        return replace(self, fields=(*self.fields, *optional_fields))


# Keys, types and field order of the three feeds, as defined by their upstream producers.
REVIEW = RecordSpec(
    "review",
    (
        Field("review_id", required=True),
        Field("user_id", required=True),
        Field("business_id", required=True),
        Field("stars", NUMBER),
        Field("date"),
        Field("text"),
        Field("useful", WHOLE_NUMBER),
        Field("funny", WHOLE_NUMBER),
        Field("cool", WHOLE_NUMBER),
    ),
)

BUSINESS = RecordSpec(
    "business",
    (
        Field("business_id", required=True),
        Field("name"),
        Field("address"),
        Field("city"),
        Field("state"),
        Field("postal_code"),
        Field("latitude", NUMBER),
        Field("longitude", NUMBER),
        Field("stars", NUMBER),
        Field("review_count", WHOLE_NUMBER),
        Field("is_open", WHOLE_NUMBER),
        Field("categories"),
        Field(
            "hours",
            nested_string_struct(
                "Monday",
                "Tuesday",
                "Friday",
                "Wednesday",
                "Thursday",
                "Sunday",
                "Saturday",
            ),
        ),
    ),
)

COVID = RecordSpec(
    "covid",
    (
        Field("business_id"),
        Field("highlights"),
        Field("delivery or takeout"),
        Field("Grubhub enabled"),
        Field("Call To Action enabled"),
        Field("Request a Quote Enabled"),
        Field("Covid Banner"),
        Field("Temporary Closed Until"),
        Field("Virtual Services Offered"),
    ),
)

FILE_SPECS = (REVIEW, BUSINESS)
COVID_FLAGS = (
    "delivery_or_takeout",
    "Grubhub_enabled",
    "Call_To_Action_enabled",
    "Request_a_Quote_Enabled",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
ERROR_SCHEMA = StructType([StructField("error", TEXT)])


class AmbiguousTableNameError(ValueError):
    """Raised when the record type cannot be inferred from the table name."""


def resolve_spec_for_table(table: str) -> RecordSpec:
    """Infer a file load's spec from its target table name, which must contain "review" or "business", but not both."""
    matching_specs = [spec for spec in FILE_SPECS if spec.name in table]
    if len(matching_specs) != 1:
        raise AmbiguousTableNameError(
            f"table name {table!r} must contain exactly one of 'review' and 'business'"
        )
    return matching_specs[0]
