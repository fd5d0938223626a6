"""Flatten a schema into its leaf fields, including nested ones, for reports with one row per column."""

from dataclasses import dataclass

from pyspark.sql.types import NumericType, StructType

from feedwright.functions.sql import identifier


@dataclass(frozen=True)
class LeafField:
    """A column or nested field. Methods return SQL expressions, optionally qualified by a struct that holds the row."""

    path: tuple[str, ...]
    is_numeric: bool

    @property
    def name(self) -> str:
        return ".".join(self.path)

    def value(self, *qualifiers: str) -> str:
        return ".".join(map(identifier, (*qualifiers, *self.path)))

    def text(self, *qualifiers: str) -> str:
        return f"string({'NULL' if self.is_numeric else self.value(*qualifiers)})"

    def number(self, *qualifiers: str) -> str:
        return f"double({self.value(*qualifiers) if self.is_numeric else 'NULL'})"


def leaves(schema: StructType, parent_path: tuple[str, ...] = ()) -> list[LeafField]:
    leaf_fields = []
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            leaf_fields += leaves(field.dataType, path)
        else:
            leaf_fields.append(LeafField(path, isinstance(field.dataType, NumericType)))
    return leaf_fields
