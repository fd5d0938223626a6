"""Spark catalog tables that are created on first use."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedwright.filesystem import Folder, ManagedFolder
from feedwright.functions.sql import identifier, literal
from feedwright.sinks.layout import Definition, Store

DEFAULT_DATASET = "test"

_GENERATION_PREFIX = "generation-"
_BUCKET_COLUMN = "_bucket"
_APPEND_BUCKET = -1
_WITHDRAWN = "_withdrawn"
_PARTITION_INFO_HEADER = "# Partition Information"


class _TableMetadata(NamedTuple):
    """Column types and table details from `DESCRIBE EXTENDED`."""

    types: dict[str, str]
    details: dict[str, str]

    @property
    def is_plain(self) -> bool:
        """Whether the table is file-based, unpartitioned and unbucketed."""
        is_file_based = self.details.get("Provider", "").lower() in (
            "avro",
            "csv",
            "json",
            "orc",
            "parquet",
        )
        return is_file_based and self.details.keys().isdisjoint(
            [_PARTITION_INFO_HEADER, "Num Buckets"]
        )

    def buckets_by(self, key: str) -> int:
        is_bucketed_by_key = (
            _BUCKET_COLUMN in self.types
            and self.details.get("Bucket Columns") == f"[{identifier(key)}]"
        )
        return int(self.details["Num Buckets"]) if is_bucketed_by_key else 0


class Warehouse:
    """Reads, appends to, merges into and overwrites catalog tables.

    Table names are `DATASET.TABLE`, optionally prefixed with `CATALOG.` or `CATALOG:`, or just `TABLE` for the default
    dataset. Names are unrestricted and case-sensitive: any that the catalog would reject or lowercase is sanitized and
    given a hash suffix. `prefix` is prepended to dataset names in the catalog to isolate trial runs from production.

    A missing table is created from its entry in `stores`, or by default as Parquet in `location/DATASET/TABLE`.
    Data files are stored in numbered generation subfolders. A table left there by an earlier session is re-registered
    from its saved definition, so jobs can resume even without a persistent catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        prefix: str = "",
        stores: Mapping[str, Store] | None = None,
    ):
        self.spark = spark
        self.location = Folder(
            spark, location or spark.conf.get("spark.sql.warehouse.dir")
        ).absolute_path()
        self.prefix = prefix
        self.stores = dict(stores or {})
        self._made: dict[str, ManagedFolder] = {}

    def sql_name(self, table: str) -> str:
        """Return the qualified table name for use in Spark SQL."""
        return f"{self._dataset(table)}.{identifier(self._parts(table)[-1])}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists, re-registering it from storage if it is missing from the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(table)) or self._take_over(
            table
        )

    def create(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table and its dataset if they do not exist."""
        if self.exists(table):
            return
        store = self.stores.get(table, Store())
        orphaned = [
            folder
            for folder in self._generations(table)
            if folder.has("_SUCCESS") and folder.names()
        ]
        if orphaned:
            inferred_schema = self.spark.read.load(
                orphaned[-1].path, store.format, mergeSchema=True
            ).schema
            schema = StructType(
                [
                    *schema,
                    *(
                        field
                        for field in inferred_schema
                        if field.name not in schema.names
                    ),
                ]
            )
        folder = orphaned[-1] if orphaned else self._generation(table, 0)
        definition = Definition.of(schema, store, partition_by=partition_by)
        definition.save(folder)
        self._register(table, definition, folder)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from other jobs are included."""
        return self._scan(table).drop(_BUCKET_COLUMN)

    def read_buckets(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match the single key column of `keys_df`.

        If the table is bucketed by that column, the scan is pruned to the buckets of those keys and of any rows
        appended since the last rewrite.
        """
        (key,), df = keys_df.columns, self._scan(table)
        if num_buckets := self._describe(table).buckets_by(key):
            affected_keys_df = keys_df.union(
                df.where(F.col(_BUCKET_COLUMN) == _APPEND_BUCKET).select(key)
            )
            bucket_ids = affected_keys_df.agg(
                F.collect_set(_compute_bucket_id(key, num_buckets))
            ).first()[0]
            df = df.where(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, [_APPEND_BUCKET, *bucket_ids]))})"
            )
        return df.drop(_BUCKET_COLUMN)

    def append(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        shared: bool = False,
    ) -> None:
        """Append `rows`, matching columns by name. Existing rows, schema, format and options are preserved.

        Concurrent appends to the same folder delete each other's uncommitted files. With `shared`, files are
        written to a staging folder and then moved into place, at the cost of one rename per file.
        """
        self.create(table, rows.schema, partition_by)
        metadata = self._describe(table)
        if unknown_columns := [
            column for column in rows.columns if column not in metadata.types
        ]:
            raise ValueError(
                f"table {table} has no column {', '.join(unknown_columns)}"
            )
        if not metadata.is_plain:
            rows.withColumn(_BUCKET_COLUMN, F.lit(_APPEND_BUCKET)).to(
                self._schema(table)
            ).write.insertInto(self.sql_name(table))
            self.spark.catalog.refreshTable(self.sql_name(table))
            return

        # Write directly to the path: inserting via the catalog lists every file, slowing a stream as the table grows.
        is_positional = metadata.details["Provider"].lower() == "csv"
        if is_positional or any(
            metadata.types[column] != type_name for column, type_name in rows.dtypes
        ):
            rows = rows.to(self._schema(table))
        writer = self._store(table, metadata).writer(rows).mode("append")
        folder = metadata.details["Location"]
        if shared:
            with Folder(self.spark, folder).temporary_child(
                "_incoming"
            ) as staging_folder:
                writer.save(staging_folder.path)
                staging_folder.move_files_to(folder)
        else:
            writer.save(folder)
        self._forget_files(table)

    def replace(
        self,
        rows: DataFrame,
        table: str,
        bucket_by: str | None = None,
        num_buckets: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself and may add columns.

        Data is written to a new generation, and the catalog is updated only after the write completes. Readers
        never see partial data, and a failed job changes nothing. Earlier generations are retained for rollback.
        `bucket_by` buckets the table by that column into `num_buckets` buckets (default: one per shuffle partition).
        """
        metadata = self._rewritable(table) if self.exists(table) else None
        store = self._store(table, metadata)
        new_fields = self._new_fields(rows.schema, table) if metadata else []
        if bucket_by:
            num_buckets = num_buckets or self._default_buckets()
            repartitioned_df = rows.repartition(num_buckets, bucket_by)
            self._redefine(
                table,
                self._write_buckets(
                    repartitioned_df, table, store, bucket_by, num_buckets
                ),
            )
            return

        folder = self._generation(table)
        is_plain = metadata is not None and metadata.is_plain
        store.writer(rows).mode("append").save(folder.path)
        Definition.of(
            (
                StructType([*self._schema(table), *new_fields])
                if is_plain
                else rows.schema
            ),
            store,
        ).save(folder)
        if not is_plain:
            self._redefine(table, folder)
            return
        if new_fields:
            self._alter(table, f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
        self._alter(table, f"SET LOCATION {literal(folder.path)}")

    def merge(
        self,
        changes_df: DataFrame,
        table: str,
        key: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace existing rows with `combine(existing_df, changes_df)`, which must preserve every input `key`.

        The first merge buckets the table by `key`. Later merges read and rewrite only the buckets affected by the
        changes or by rows appended in between, and grouping or joining by `key` does not shuffle existing rows.
        """
        metadata = self._rewritable(table)
        num_buckets = metadata.buckets_by(key) or self._default_buckets()
        repartitioned_df = changes_df.repartition(num_buckets, key)
        merged_df = combine(
            self.read_buckets(table, changes_df.select(key)), repartitioned_df
        )
        store = self._store(table, metadata)
        if not metadata.buckets_by(key):
            self._redefine(
                table, self._write_buckets(merged_df, table, store, key, num_buckets)
            )
            return

        definition = Definition.load(Folder(self.spark, metadata.details["Location"]))
        if new_fields := self._new_fields(merged_df.schema, table):
            self._alter(table, f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
        folder = self._write_buckets(
            merged_df, table, store, key, num_buckets, definition.first_generation
        )
        rewritten_partitions = _get_latest_bucket_folders([folder])
        self._add_partitions(table, rewritten_partitions)
        for partition, path in rewritten_partitions.items():
            self._alter(table, f"PARTITION ({partition}) SET LOCATION {literal(path)}")
        self._alter(table, f"SET LOCATION {literal(folder.path)}")

    def withdraw(self, table: str, column: str, value: int) -> None:
        """Permanently drop a partition from the table, leaving its data files in place."""
        partition = f"{column}={value:d}"
        folder = Folder(
            self.spark, f"{self._external(table).details['Location']}/{partition}"
        )
        if folder.exists():
            folder.write_text(_WITHDRAWN, "")
            self._alter(table, f"DROP IF EXISTS PARTITION ({partition})")

    def discard_superseded(self, table: str) -> list[str]:
        """Delete the superseded generations that this instance created.

        Returns the paths of superseded generations from other runs, which are left for their owner to delete.
        """
        location = Folder(self.spark, self._describe(table).details["Location"])
        definition = Definition.load(location)
        oldest_in_use = (
            (definition.first_generation or location.name) if definition else ""
        )
        superseded_paths = [
            folder.path
            for folder in self._generations(table)
            if folder.name < oldest_in_use
        ]
        unowned_paths = [path for path in superseded_paths if path not in self._made]
        for path in self._made.keys() & superseded_paths:
            self._made.pop(path).remove()
        return unowned_paths

    def _scan(self, table: str) -> DataFrame:
        if self.exists(table):
            self.spark.catalog.refreshTable(self.sql_name(table))
        return self.spark.table(self.sql_name(table))

    def _schema(self, table: str) -> StructType:
        return self.spark.table(self.sql_name(table)).schema.toNullable()

    def _new_fields(self, schema: StructType, table: str) -> list[StructField]:
        existing_types = {field.name: field.dataType for field in self._schema(table)}
        fields = schema.toNullable().fields
        if mismatched := [
            field.name
            for field in fields
            if existing_types.get(field.name, field.dataType) != field.dataType
        ]:
            raise ValueError(
                f"table {table} has another type for {', '.join(mismatched)}"
            )
        return [field for field in fields if field.name not in existing_types]

    def _describe(self, table: str) -> _TableMetadata:
        entries = [
            row[:2]
            for row in self.spark.sql(
                f"DESCRIBE EXTENDED {self.sql_name(table)}"
            ).collect()
        ]
        return _TableMetadata(dict(takewhile(all, entries)), dict(entries))

    def _external(self, table: str) -> _TableMetadata:
        """Return the table's metadata, requiring it to be external: dropping a managed table deletes its files."""
        metadata = self._describe(table)
        if metadata.details.get("Type") != "EXTERNAL":
            raise ValueError(
                f"table {table} must be an external table to be changed other than by appending"
            )
        return metadata

    def _rewritable(self, table: str) -> _TableMetadata:
        metadata = self._external(table)
        if not metadata.is_plain and _BUCKET_COLUMN not in metadata.types:
            raise ValueError(
                f"table {table} must be an unpartitioned table of plain files to be rewritten"
            )
        return metadata

    def _store(self, table: str, metadata: _TableMetadata | None) -> Store:
        if metadata is None:
            return self.stores.get(table, Store())
        options = {}
        if "Storage Properties" in metadata.details:
            metadata_json = self.spark.sql(
                f"DESCRIBE EXTENDED {self.sql_name(table)} AS JSON"
            ).first()[0]
            options = json.loads(metadata_json)["storage_properties"]
        return Store(metadata.details["Provider"], options)

    def _default_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write_buckets(
        self,
        rows: DataFrame,
        table: str,
        store: Store,
        key: str,
        num_buckets: int,
        first_generation: str = "",
    ) -> Folder:
        """Write a new generation with one partition per bucket, so that buckets can be relocated independently.

        Uses a staging table because Spark supports bucketed writes only to catalog tables.
        """
        folder = self._generation(table)
        staging_table = f"{self._dataset(table)}.staging_{uuid.uuid4().hex}"
        rows = rows.withColumn(_BUCKET_COLUMN, _compute_bucket_id(key, num_buckets))
        self._create_dataset(table)
        store.writer(rows).partitionBy(_BUCKET_COLUMN).bucketBy(
            num_buckets, key
        ).saveAsTable(staging_table, path=folder.path)
        self.spark.sql(f"DROP TABLE {staging_table}")
        layout = {
            "bucket_key": key,
            "buckets": num_buckets,
            "first_generation": first_generation or folder.name,
        }
        Definition.of(rows.schema, store, partition_by=[_BUCKET_COLUMN], **layout).save(
            folder
        )
        return folder

    def _forget_files(self, table: str) -> None:
        """Invalidate the table's cached file listing. The public `refreshTable` would relist the files eagerly."""
        *_, dataset, name = self._parts(table)
        session_state = self.spark._jsparkSession.sessionState()
        qualified_name = f"{identifier(self.prefix + dataset)}.{identifier(name)}"
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(qualified_name)
        )

    def _take_over(self, table: str) -> bool:
        """Register the table from its latest committed generation, and return whether one was found.

        A generation is committed once its definition is saved, which happens after its data files are written.
        """
        for folder in reversed(self._generations(table)):
            if definition := Definition.load(folder):
                self._register(table, definition, folder)
                return True
        return False

    def _redefine(self, table: str, folder: Folder) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
        self._register(table, Definition.load(folder), folder)

    def _register(self, table: str, definition: Definition, folder: Folder) -> None:
        name = self.sql_name(table)
        self._create_dataset(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {definition.sql()} LOCATION {literal(folder.path)}"
        )
        if definition.bucket_key:
            active_generations = [
                gen
                for gen in self._generations(table)
                if gen.name >= definition.first_generation
            ]
            self._add_partitions(
                table,
                _get_latest_bucket_folders(
                    list(filter(Definition.load, active_generations))
                ),
            )
        elif definition.partition_by and folder.names():
            self.spark.catalog.recoverPartitions(name)
            for partition in folder.names():
                if folder.has(f"{partition}/{_WITHDRAWN}"):
                    self._alter(table, f"DROP IF EXISTS PARTITION ({partition})")

    def _add_partitions(self, table: str, paths: Mapping[str, str]) -> None:
        clauses = " ".join(
            f"PARTITION ({partition}) LOCATION {literal(path)}"
            for partition, path in paths.items()
        )
        self._alter(table, f"ADD IF NOT EXISTS {clauses}")

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name(table)} {clause}")

    def _create_dataset(self, table: str) -> None:
        folder = "/".join([self.location, *self._parts(table)[:-1]])
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._dataset(table)} LOCATION {literal(folder)}"
        )

    def _dataset(self, table: str) -> str:
        *catalog, dataset, _ = self._parts(table)
        return ".".join(map(identifier, [*catalog, self.prefix + dataset]))

    def _parts(self, table: str) -> list[str]:
        """Split a table name into catalog (only if it names one configured in the session), dataset and table."""
        dataset, dot, name = table.rpartition(".")
        catalog, *rest = re.split("[.:]", dataset, maxsplit=1)
        if rest and (
            catalog == "spark_catalog"
            or self.spark.conf.get(f"spark.sql.catalog.{catalog}", None)
        ):
            return [catalog, _to_catalog_name(rest[0]), _to_catalog_name(name)]
        return [
            _to_catalog_name(dataset if dot else DEFAULT_DATASET),
            _to_catalog_name(name),
        ]

    def _folder(self, table: str) -> Folder:
        if path := self.stores.get(table, Store()).path:
            return Folder(self.spark, Folder(self.spark, path).absolute_path())
        return Folder(self.spark, "/".join([self.location, *self._parts(table)]))

    def _generations(self, table: str) -> list[Folder]:
        folder = self._folder(table)
        return [
            folder.child(name)
            for name in folder.names()
            if name.startswith(_GENERATION_PREFIX)
        ]

    def _generation(self, table: str, number: int | None = None) -> Folder:
        """Get or create generation `number` (default: the next). A concurrent job may have created generation 0."""
        if number is None:
            number = (
                max(
                    (
                        int(gen.name.removeprefix(_GENERATION_PREFIX))
                        for gen in self._generations(table)
                    ),
                    default=0,
                )
                + 1
            )
        parent = self._folder(table)
        name = f"{_GENERATION_PREFIX}{number:06d}"
        if parent.has(name):
            return parent.child(name)
        new_folder = ManagedFolder(self.spark, f"{parent.path}/{name}")
        self._made[new_folder.path] = new_folder
        return new_folder


def _to_catalog_name(name: str) -> str:
    if re.fullmatch("[a-z0-9_]{1,80}", name):
        return name
    return f"{re.sub('[^a-z0-9]+', '_', name.lower())[:64]}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _compute_bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))


def _get_latest_bucket_folders(generations: Sequence[Folder]) -> dict[str, str]:
    """Map each partition to its latest folder. The append bucket always points to the last generation."""
    latest = {
        name: f"{folder.path}/{name}"
        for folder in generations
        for name in folder.names()
    }
    return latest | {
        f"{_BUCKET_COLUMN}={_APPEND_BUCKET}": f"{generations[-1].path}/{_BUCKET_COLUMN}={_APPEND_BUCKET}"
    }
