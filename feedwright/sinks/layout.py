"""Table storage layout: user-specified storage options and the table definition registered in the catalog."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from feedwright.filesystem import Folder
from feedwright.functions.sql import identifier, identifiers, literal

DEFINITION_FILE = "_definition.json"


@dataclass(frozen=True)
class Store:
    """File format and write options for a new table, with an optional path overriding the warehouse default."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options)


@dataclass(frozen=True)
class Definition:
    """Metadata needed to register a table, saved alongside the data files to support non-persistent catalogs.

    If `bucket_key` is set, each bucket is in the latest generation that wrote it, starting from `first_generation`.
    """

    columns: str
    format: str
    options: dict[str, str]
    partition_by: Sequence[str] = ()
    bucket_key: str | None = None
    buckets: int = 0
    first_generation: str = ""

    @classmethod
    def of(cls, schema: StructType, store: Store, **layout) -> "Definition":
        return cls(
            schema.toNullable().toDDL(), store.format, dict(store.options), **layout
        )

    @classmethod
    def load(cls, folder: Folder) -> "Definition | None":
        text = folder.read_text(DEFINITION_FILE)
        return cls(**json.loads(text)) if text else None

    def save(self, folder: Folder) -> None:
        folder.write_text(DEFINITION_FILE, json.dumps(asdict(self)))

    def sql(self) -> str:
        """Return the CREATE TABLE clauses between the table name and LOCATION."""
        clauses = [f"({self.columns}) USING {identifier(self.format)}"]
        if self.options:
            clauses.append(
                f"OPTIONS ({', '.join(' '.join(map(literal, option)) for option in self.options.items())})"
            )
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({identifiers(self.partition_by)})")
        if self.bucket_key:
            clauses.append(
                f"CLUSTERED BY ({identifier(self.bucket_key)}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)
