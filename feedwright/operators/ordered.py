"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. Here, groups too large for one shuffle partition are
range-partitioned into slices by key and order, so a skewed group spans as many slices as it needs. Windows run
within each slice and are then combined with partial aggregates of the other slices. The number of skewed groups is
roughly bounded by the number of partitions, so these aggregates are safe to broadcast. Other groups are not split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.execution import is_broadcastable, estimate_shuffle_tasks
from feedwright.functions.sql import identifier, identifiers
from feedwright.scratch import cached, checkpoint_eagerly

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# This many counters per slice keeps the error of `approx_top_k` below a third of a slice.
_COUNTERS_PER_SLICE = 10
# The maximum that `approx_top_k` accepts.
_MAX_COUNTERS = 1_000_000


@dataclass(frozen=True)
class WindowAggregate:
    """SQL templates for a window function over `value`, its per-slice aggregate, and combining the two results."""

    value: str
    window: str
    summary: str
    combine: str


def sum_preceding(value: str) -> WindowAggregate:
    """Sum `value` over the group's preceding rows, defaulting to 0."""
    window = f"sum({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME})"
    return WindowAggregate(
        value, window, "sum({value})", "coalesce({inside}, 0) + coalesce({carried}, 0)"
    )


def sum_excluding_current(value: str) -> WindowAggregate:
    """Sum `value` over all other rows of the group, defaulting to 0."""
    window = "sum({value}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) - {value}"
    return replace(sum_preceding(value), window=window)


def max_preceding(value: str) -> WindowAggregate:
    """Take the maximum `value` among the group's preceding rows."""
    return WindowAggregate(
        value,
        f"max({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        "max({value})",
        "greatest({inside}, {carried})",
    )


def previous_non_null(value: str) -> WindowAggregate:
    """Take the last non-null `value` among the group's preceding rows."""
    summary = "max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value,
        f"last({{value}}, true) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        summary,
        "coalesce({inside}, {carried})",
    )


def next_non_null(value: str) -> WindowAggregate:
    """Take the first non-null `value` among the group's following rows."""
    summary = "min_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value,
        "lead({value}) IGNORE NULLS OVER ({over})",
        summary,
        "coalesce({inside}, {carried})",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Skewed groups are split into evenly sized slices, numbered from 0. Unsplit groups get negative slice ids.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_borders: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group `rows` and split skewed groups into slices. If `keys` is empty, all rows form one group."""
        if keys and is_broadcastable(rows):
            return cls(
                rows.selectExpr("*", "0 AS _slice"), keys, order, has_borders=False
            )
        with cached(rows):
            if keys:
                sliced, has_split_groups = _split_skewed_groups(rows, keys, order)
            else:
                sliced, has_split_groups = (
                    _add_slice_id(rows.repartitionByRange(*order)).withColumn(
                        "_all", F.lit(0)
                    ),
                    True,
                )
            # Range boundaries are sampled, so checkpoint to keep them from changing on recomputation after executor loss.
            return cls(
                checkpoint_eagerly(sliced), keys or ["_all"], order, has_split_groups
            )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_all")

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **aggregates: WindowAggregate) -> "OrderedGroups":
        """Add one column per window aggregate, computed across all slices of the group."""
        window_spec = f"PARTITION BY _slice, {identifiers(self.keys)} ORDER BY {identifiers(self.order)}"
        window_exprs, result_exprs = [], []
        for name, aggregate in aggregates.items():
            cross_slice_sql = f"_carried_{name}" if self.has_borders else "NULL"
            window_exprs.append(
                f"{aggregate.window.format(value=aggregate.value, over=window_spec)} AS _inside_{name}"
            )
            result_exprs.append(
                f"{aggregate.combine.format(inside=f'_inside_{name}', carried=cross_slice_sql)} AS {name}"
            )
        windowed = self.sliced.selectExpr("*", *window_exprs)
        if self.has_borders:
            join_condition = " AND ".join(
                f"{key} <=> _group.{key}"
                for key in map(identifier, ["_slice", *self.keys])
            )
            windowed = windowed.join(
                F.broadcast(self._carried(aggregates)), F.expr(join_condition), "left"
            )
        return replace(
            self,
            sliced=windowed.selectExpr(
                *map(identifier, self.sliced.columns), *result_exprs
            ),
        )

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a multi-slice group, compute the aggregates over the group's other slices."""
        keys = identifiers(self.keys)
        order = identifiers(self.order)
        window_spec = f"PARTITION BY {keys} ORDER BY _slice"
        summary_exprs = []
        window_exprs = [f"count(*) OVER (PARTITION BY {keys}) AS _slices"]
        for name, aggregate in aggregates.items():
            summary_exprs.append(
                F.expr(
                    f"{aggregate.summary.format(value=aggregate.value, order=order)} AS _summary_{name}"
                )
            )
            window_exprs.append(
                f"{aggregate.window.format(value=f'_summary_{name}', over=window_spec)} AS _carried_{name}"
            )
        slice_summaries = (
            self.sliced.where("_slice >= 0")
            .groupBy("_slice", *self.keys)
            .agg(*summary_exprs)
        )
        return slice_summaries.selectExpr(
            f"struct(_slice, {keys}) AS _group", *window_exprs
        ).where("_slices > 1")


def _split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Add `_slice` to the cached `rows` and report whether any group was split. Only split groups are shuffled."""
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_hash = F.xxhash64(*map(identifier, keys))
    unsplit_rows = rows.withColumn(
        "_slice", -1 - F.pmod(group_hash, F.lit(num_slices)).cast("int")
    )
    if not (skewed_hashes := _find_skewed_groups(rows, group_hash, num_slices)):
        return unsplit_rows, False
    # A group's rows compress well, so without an explicit partition count AQE would coalesce the slices again.
    skewed_rows = rows.where(group_hash.isin(skewed_hashes)).repartitionByRange(
        num_slices, *keys, *order
    )
    return (
        _add_slice_id(skewed_rows).union(
            unsplit_rows.where(~group_hash.isin(skewed_hashes))
        ),
        True,
    )


def _find_skewed_groups(
    rows: DataFrame, group_hash: Column, num_slices: int
) -> list[int]:
    """Return hashes of groups above one task's share of the cached `rows`. Borderline false positives are harmless."""
    num_counters = min(_COUNTERS_PER_SLICE * num_slices, _MAX_COUNTERS)
    counts = rows.select(group_hash.alias("value")).selectExpr(
        "count(*)", f"approx_top_k(value, {num_counters}, {num_counters})"
    )
    total_rows, largest_groups = counts.collect()[0]
    # Build a new plan, since only one created after the cache is populated has accurate size statistics.
    num_tasks = estimate_shuffle_tasks(rows.select("*"))
    return sorted(
        value for value, size in largest_groups if size * num_tasks > total_rows
    )


def _add_slice_id(partitioned: DataFrame) -> DataFrame:
    return partitioned.selectExpr("*", "spark_partition_id() AS _slice")
