"""Lookup joins that handle key skew on the left side by salting."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwright.execution import is_broadcastable
from feedwright.functions.sql import identifiers

# The salt column. The random suffix avoids collisions with the caller's columns.
SHARD = f"_shard_{secrets.token_hex(4)}"

_MAX_SHARDS = 1000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` of any size that has few rows per key.

    Spark broadcasts a dimension below its size threshold, in which case skew does not matter. Above it, hot keys
    are salted with the columns `by`, which must vary among the facts of one key. Detecting hot keys takes an extra
    pass, so facts that are expensive to compute should be cached or materialised, unless `skewed_like` provides a
    cheaper DataFrame with the same hot keys.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, list(keys), how)
    hot_keys = HotKeys.of(facts if skewed_like is None else skewed_like, keys)
    return (
        hot_keys.scatter(facts, by)
        .join(hot_keys.replicate(dimension), hot_keys.join_columns, how)
        .drop(SHARD)
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of keys with too many rows for one shuffle partition, and the number of shards per hot key."""

    keys: Sequence[str]
    hashes: Sequence[int]
    shards: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one pass. At most `shards` hashes are collected; false positives are harmless."""
        num_shards = min(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARDS
        )
        frequent_hashes = rows.selectExpr(
            f"xxhash64({identifiers(keys)}) AS key_hash"
        ).freqItems(["key_hash"], 1 / num_shards)
        return cls(keys, sorted(frequent_hashes.collect()[0][0]), num_shards)

    @property
    def join_columns(self) -> list[str]:
        return [*self.keys, SHARD]

    def scatter(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt the rows of hot keys. The salt is a hash of `by`, so it is deterministic across task retries."""
        return rows.selectExpr(
            "*", f"pmod(hash({identifiers(by)}), {self._shards_of_row()}) AS {SHARD}"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys to every shard."""
        return rows.selectExpr(
            "*", f"explode(sequence(0, {self._shards_of_row()} - 1)) AS {SHARD}"
        )

    def _shards_of_row(self) -> str:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes) or "NULL"
        return f"if(xxhash64({identifiers(self.keys)}) IN ({hash_literals}), {self.shards}, 1)"
