"""Fault injection helpers for verifying that jobs recover from storage failures."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwright.sinks.warehouse import Warehouse


class FaultInjectingWarehouse(Warehouse):
    """A warehouse for recovery testing that raises `error` once, on the `nth` append to `table`.

    The error is raised before the rows are written, or afterwards if `after_write` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        error: Exception,
        nth: int = 1,
        after_write: bool = False,
    ):
        super().__init__(
            warehouse.spark, warehouse.location, warehouse.prefix, warehouse.stores
        )
        self._table = table
        self._error = error
        self._appends_left = nth
        self._after_write = after_write

    @property
    def has_struck(self) -> bool:
        return self._appends_left <= 0

    def append(self, rows: DataFrame, table: str, **options) -> None:
        should_fail = table == self._table and self._appends_left == 1
        if self._after_write or not should_fail:
            super().append(rows, table, **options)
        if table == self._table:
            self._appends_left -= 1
        if should_fail:
            raise self._error


def crash_and_resume(
    warehouse: Warehouse, table: str, start_query: Callable[[Warehouse], StreamingQuery]
) -> None:
    """Fail a stream right after its second append to `table`, before the checkpoint commit, then restart it."""
    failing_warehouse = FaultInjectingWarehouse(
        warehouse, table, RuntimeError("drill: job killed"), nth=2, after_write=True
    )
    try:
        start_query(failing_warehouse).awaitTermination()
    except StreamingQueryException:
        if not failing_warehouse.has_struck:
            raise
    start_query(warehouse).awaitTermination()
