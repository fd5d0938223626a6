"""A merge-on-read table for streaming upserts that avoids a full rewrite on every micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions.sql import identifier, identifiers
from feedwright.functions.times import MICROS_PER_DAY, units_since_epoch
from feedwright.operators.lookup import lookup_join
from feedwright.operators.spans import Period
from feedwright.sinks.warehouse import Warehouse

_COMPACTED_BATCH_ID = -1


@dataclass(frozen=True)
class KeyedTable:
    """Appends changes to the changelog `NAME_log` and exposes the latest row per key through the view `NAME`.

    Merges are idempotent: a replayed batch reads only the state from earlier batches and writes the same rows again,
    which the view deduplicates. A keyed table relies on batch ids, so it is tied to a single streaming checkpoint.

    Attributes:
        version: Ordering columns. The latest row per key has the highest values, with batch id as the tiebreaker.
        summed: If true, rows are additive deltas, one per key and batch, and the view returns their sums.
        visible: SQL predicate applied to each key's latest row. Rows that fail it are hidden, allowing soft deletes.
        shown: The view's columns as SQL expressions. Defaults to the schema's columns.
        dated_by: Timestamp column used to sort the log, enabling data skipping on date range reads.
        compact_every: Compaction interval in batches. Superseded rows are dropped only if the log has doubled.
    """

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    summed: bool = False
    visible: str = "true"
    shown: Sequence[str] = ()
    dated_by: str | None = None
    compact_every: int = 50

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    def create(self) -> "KeyedTable":
        """Create the log table if it does not exist, and create or replace the view."""
        schema = StructType.fromDDL(self.schema)
        select_list = ", ".join(self.shown) or identifiers(schema.names)
        self.warehouse.create(
            self.log, schema.add("_batch", "long").add("_day", "long")
        )
        self.warehouse.spark.sql(
            f"""
            CREATE OR REPLACE VIEW {self.warehouse.sql_name(self.name)} AS
            SELECT {select_list} FROM ({self._resolved(self.warehouse.sql_name(self.log))}) WHERE {self.visible}"""
        )
        return self

    def written(
        self,
        batch_id: int,
        period: Period | None = None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Return log rows written before `batch_id`, optionally filtered to `period` and semi-joined to `touched`."""
        log_df = self.warehouse.read(self.log).where(f"_batch < {batch_id}")
        if period:
            # Filter on `_day` too: Parquet has statistics for it, but not for Spark's default timestamp encoding.
            log_df = log_df.where(
                f"{period.touches('_day')} AND {period.holds(self.dated_by)}"
            )
        if touched is None:
            return log_df
        if set(self.keys) <= set(touched.columns):
            return log_df.join(touched.distinct(), touched.columns, "left_semi")
        # The join may be skewed: one value, such as a high-volume business, can match a large share of the keys.
        return lookup_join(
            log_df, touched.distinct(), touched.columns, by=self.keys, how="left_semi"
        )

    def state(
        self,
        batch_id: int,
        period: Period | None = None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest `written` row per key, including soft-deleted rows.

        If any row for a key matches the filters, that key's latest row must match them too.
        """
        return self.warehouse.spark.sql(
            self._resolved("{log}"), log=self.written(batch_id, period, touched)
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changed rows to the log, compacting it first if due."""
        if batch_id and batch_id % self.compact_every == 0:
            self._compact(batch_id)
        self.warehouse.append(self._stamped(changes, batch_id), self.log)

    def _resolved(self, log: str) -> str:
        """Build the SQL that reduces `log` to one row per key, deduplicating replayed batches."""
        columns = StructType.fromDDL(self.schema).names
        keys = identifiers(self.keys)
        if self.summed:
            sums = (
                f"sum({identifier(name)}) AS {identifier(name)}"
                for name in columns
                if name not in self.keys
            )
            return f"SELECT {keys}, {', '.join(sums)} FROM (SELECT DISTINCT * FROM {log}) GROUP BY {keys}"
        order_by = ", ".join(
            f"{identifier(column)} DESC" for column in (*self.version, "_batch")
        )
        row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
        return f"SELECT {identifiers(columns)} FROM (SELECT *, {row_number} AS _recency FROM {log}) WHERE _recency = 1"

    def _compact(self, batch_id: int) -> None:
        """Compact the log only once it has doubled, keeping total rewrite cost proportional to the rows written."""
        counts = self.written(batch_id).selectExpr(
            "count(*)", f"count_if(_batch = {_COMPACTED_BATCH_ID})"
        )
        total_count, compacted_count = counts.collect()[0]
        if total_count >= 2 * compacted_count:
            state = self.state(batch_id).repartitionByRange(
                *filter(None, [self.dated_by, *self.keys])
            )
            self.warehouse.replace(self._stamped(state, _COMPACTED_BATCH_ID), self.log)

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        epoch_day = (
            units_since_epoch(self.dated_by, MICROS_PER_DAY)
            if self.dated_by
            else F.expr("bigint(NULL)")
        )
        with_metadata = df.select(
            "*", F.expr(f"{batch_id}L AS _batch"), epoch_day.alias("_day")
        )
        return (
            with_metadata.sortWithinPartitions("_day")
            if self.dated_by
            else with_metadata
        )
