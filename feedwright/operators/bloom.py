"""A distributed Bloom filter, stored as a table so that it is not limited by the memory of one machine.

The filter is an array of 64-bit words. Each key sets a few bits in a single word, so building the filter is an
aggregation and probing it is a join. At three keys per word, the false positive rate is about 1 in 700.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def _bit_position_exprs(key: str, num_words: int) -> list[str]:
    bit_hash = f"xxhash64('bits', {identifier(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({bit_hash}, {6 * index}) & 63))"
        for index in range(_BITS_PER_KEY)
    )
    return [
        f"pmod(xxhash64({identifier(key)}), {num_words}L) AS word",
        f"{' | '.join(bit_exprs)} AS key_bits",
    ]


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`: one row per non-empty `word`, with its `bits` and the filter size in `words`."""
    num_words = max(1, math.ceil(df.count() / _KEYS_PER_WORD))
    hashed = df.selectExpr(*_bit_position_exprs(key, num_words))
    return hashed.groupBy("word").agg(
        F.expr("bit_or(key_bits) AS bits"), F.expr(f"{num_words}L AS words")
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean `output_column` to `df` (one row per key) that is false only if the key is definitely absent."""
    first_row = bloom_filter.select("words").first()
    hashed = df.selectExpr(
        "*", *_bit_position_exprs(key, first_row.words if first_row else 1)
    )
    return hashed.join(bloom_filter.select("word", "bits"), "word", "left").selectExpr(
        *map(identifier, df.columns),
        f"(coalesce(bits, 0) & key_bits) = key_bits AS {identifier(output_column)}",
    )
