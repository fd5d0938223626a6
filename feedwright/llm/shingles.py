"""Build word shingle sets sorted in a single corpus-wide order, least frequent shingle first.

Documents are hash-partitioned into blocks. Each block counts its shingles in hashed counters and sends the counts to
the shards that own those counters. Each shard sums the counts and returns each counter's level, a log-scaled total. The
number of counters scales with the corpus, and a block sends one count per shingle regardless of its frequency. Hash
collisions can only overestimate frequency, so a total of one guarantees that a shingle occurs in no other document.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import (
    lengths_to_offsets,
    hash_spans,
    slice_batches,
    concat_utf8,
    find_runs,
    mix64,
)

register_pickle_by_value(__name__)

_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "block": pa.int32(),
        "prefix_size": pa.int32(),
        "shared": pa.list_(pa.int64()),
    }
)
_MESSAGE_SCHEMA = "block int, shard int, parcel binary"
_COUNTER_BITS = 24
_LEVELS_PER_DOUBLING = 3
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's `doc_id` and shingle set `size`, plus the fields needed for a similarity join.

    Only rows with enough shingles in other documents to reach `threshold` get a `fingerprint` of their set. One row per
    fingerprint and `block` also holds the `shared` shingles as ascending integers. Any two sets that meet `threshold`
    have a common shingle within the first `prefix_size` entries of each.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = max(
        -(-total_bytes // block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks))
    ).groupBy("block")

    def count_shingles(rows: pa.Table) -> pa.Table:
        counters, counts = np.unique(
            _counter_indices(list(shingle_sets(rows, width)), n_blocks),
            return_counts=True,
        )
        shards, starts = np.unique(counters >> _COUNTER_BITS, return_index=True)
        slots = counters & ((1 << _COUNTER_BITS) - 1)
        payloads = [
            _pack(np.diff(slots[a:b], prepend=0), counts[a:b])
            for a, b in pairwise([*starts, len(slots)])
        ]
        return _build_message_table(
            np.full(len(shards), rows["block"][0].as_py()), shards, payloads
        )

    def sort_shingles(rows: pa.Table, responses: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rows, width))
        shard_levels = [
            _unpack(payload, 1)[0]
            for payload in responses.sort_by("shard")["parcel"].to_pylist()
        ]
        levels = np.concatenate([np.empty(0, np.uint32), *shard_levels])[
            np.unique_inverse(_counter_indices(sets, n_blocks))[1]
        ]
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        block = rows["block"][0].as_py()
        seen_fingerprints = set()
        records = []
        for doc_id, shingles, (start, end) in zip(
            rows["doc_id"].to_pylist(), sets, pairwise(offsets)
        ):
            set_fields = _describe(
                shingles, levels[start:end], threshold, seen_fingerprints
            )
            records.append({"doc_id": doc_id, "block": block, **set_fields})
        return pa.Table.from_pylist(records, _SET_SCHEMA)

    responses = (
        blocks.applyInArrow(count_shingles, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_build_responses, _MESSAGE_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        sort_shingles, from_arrow_schema(_SET_SCHEMA)
    )


def shingle_sets(rows: pa.Table, width: int) -> Iterator[np.ndarray]:
    """Yield sorted, distinct 64-bit shingle hashes per `text`. Texts with 1 to `width` words produce one shingle."""
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    for batch in slice_batches(rows.to_batches(), 1 << 20):
        data, byte_offsets = concat_utf8(batch["text"])
        starts, ends = find_runs(_IS_WORD_BYTE[data])
        word_offsets = np.searchsorted(starts, byte_offsets)
        # Zero-pad each text so that shingles don't cross document boundaries.
        words = np.insert(
            hash_spans(_LOWERCASE_TABLE[data], starts, ends - starts),
            np.repeat(word_offsets[1:], width),
            0,
        )
        hashes = mix64(
            sum(
                words[pos : len(words) - width + pos] * factors[pos]
                for pos in range(width)
            )
        )
        for doc_index, (first, last) in enumerate(pairwise(word_offsets.tolist())):
            start = first + doc_index * width
            count = max(last - first - width + 1, min(last - first, 1))
            doc_hashes = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )


def _counter_indices(sets: list[np.ndarray], n_shards: int) -> np.ndarray:
    """Return each shingle's counter index: the shard in the high bits and the slot in the low `_COUNTER_BITS` bits."""
    hashes = np.concatenate(sets)
    shard = ((hashes >> 32) * np.uint64(n_shards)) >> 32
    slot = hashes & ((1 << _COUNTER_BITS) - 1)
    return ((shard << _COUNTER_BITS) | slot).view(np.int64)


def _build_responses(requests: pa.Table) -> pa.Table:
    deltas, counts = zip(
        *(_unpack(payload, 2) for payload in requests["parcel"].to_pylist())
    )
    slots = np.unique_inverse(
        np.concatenate([np.cumsum(arr, dtype=np.uint32) for arr in deltas])
    )[1]
    totals = np.bincount(slots, np.concatenate(counts))
    levels = (
        np.ceil(_LEVELS_PER_DOUBLING * np.log2(totals))
        .clip(max=127)
        .astype(np.uint8)[slots]
    )
    payloads = [
        _pack(levels[start:end])
        for start, end in pairwise(lengths_to_offsets([len(arr) for arr in deltas]))
    ]
    return _build_message_table(
        requests["block"].to_numpy(), requests["shard"].to_numpy(), payloads
    )


def _describe(
    shingles: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    seen_fingerprints: set[bytes],
) -> dict:
    size = len(shingles)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    prefix_size = np.count_nonzero(levels) - min_overlap + 1
    if not size or prefix_size <= 0:
        return {"size": size}
    fingerprint = xxhash.xxh3_128_digest(shingles)
    if fingerprint in seen_fingerprints:
        return {"size": size, "fingerprint": fingerprint}
    seen_fingerprints.add(fingerprint)
    shared = np.sort((levels.astype(np.uint64) << 56 | shingles >> 8)[levels > 0]).view(
        np.int64
    )
    return {
        "size": size,
        "fingerprint": fingerprint,
        "prefix_size": prefix_size,
        "shared": shared,
    }


def _build_message_table(
    blocks: np.ndarray, shards: np.ndarray, payloads: list[bytes]
) -> pa.Table:
    columns = [
        pa.array(blocks, pa.int32()),
        pa.array(shards, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["block", "shard", "parcel"])


def _pack(*columns: np.ndarray) -> bytes:
    """Compress small 32-bit integers, splitting them into byte planes first so that their zero bytes compress well."""
    planes = (
        np.concatenate(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(payload: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload[4:], int.from_bytes(payload[:4]), "zstd"), np.uint8
    )
    return planes.reshape(4, -1).T.copy().view("<u4").reshape(n_columns, -1)
