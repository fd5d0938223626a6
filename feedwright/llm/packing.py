"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Each task tokenizes its own documents and packs them in pools of a few thousand windows. At that size, padding is
already a small fraction of a percent, so no tokens need to be shuffled and memory does not grow with the input.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.execution import register_pickle_by_value
from feedwright.llm.frames import map_texts
from feedwright.llm.tokens import ID_BYTES, Encoder

register_pickle_by_value(__name__)

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCE_BATCH_SIZE = 256


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Windows bucketed by remaining capacity, with a max segment tree over the non-empty buckets."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, free_space: int) -> None:
        self._by_room[free_space].append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit window for `length` and return it with its free space, or None if no window fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._first_leaf
        window = self._by_room[free_space].pop()
        self._refresh(free_space)
        return window, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        subtree_max = free_space if self._by_room[free_space] else 0
        while node and self._tree[node] != subtree_max:
            self._tree[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._tree[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack `lengths` (each 1 to `capacity`) and return the indices in each window. Ties keep their input order."""
    windows: list[list[int]] = []
    open_windows = OpenWindows(capacity)
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        window, free_space = open_windows.take_tightest(lengths[item]) or (
            len(windows),
            capacity,
        )
        if window == len(windows):
            windows.append([])
        windows[window].append(item)
        open_windows.add(window, free_space - lengths[item])
    return windows


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    pad_id: int = 0,
    pool_windows: int = 4096,
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per sequence with `sequence_id`, `n_tokens`, `ids` and `pieces`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `window` are split,
    into full windows plus a remainder. `ids` holds little-endian 32-bit integers, padded to `window` unless `n_tokens`
    is a power of two. Each piece records its `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, and its `offset` in the sequence. Sequence ids are unique but not consecutive, and depend on the input
    partitioning, so materialize the result before joining on them. `tokenizer_file` is read on the driver and
    broadcast to the executors.

    Null or empty text is encoded as just `end_id`. Duplicate rows and rows with null ids are packed as separate
    documents, and ties in length are broken by `doc_id`. Other columns are ignored, and empty input returns an empty
    result.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    end_bytes, pad_bytes = (
        token_id.to_bytes(ID_BYTES, "little") for token_id in (end_id, pad_id)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast.value["encoder"].encode(batch["text"]),
            ):
                ids += end_bytes
                doc_tokens = len(ids) // ID_BYTES
                for start in range(0, doc_tokens, window):
                    piece_ids = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                    yield Piece(
                        doc_id, start, len(piece_ids) // ID_BYTES, doc_tokens, piece_ids
                    )

    def build_sequence(sequence_id: int, pieces: list[Piece]) -> dict:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = pad_bytes * (window - n_tokens) if n_tokens.bit_count() > 1 else b""
        return {
            "sequence_id": sequence_id,
            "n_tokens": n_tokens,
            "ids": b"".join(piece.ids for piece in pieces) + padding,
            "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _iter_pools(tokenize_and_split(batches), pool_windows * window):
            pool.sort(key=lambda piece: (piece.doc_id or 0, piece.start, piece.ids))
            for bins in batched(
                best_fit_decreasing([piece.length for piece in pool], window),
                _SEQUENCE_BATCH_SIZE,
            ):
                rows = [
                    build_sequence(
                        next(sequence_ids), [pool[index] for index in indices]
                    )
                    for indices in bins
                ]
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    return map_texts(docs, pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `ids`."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            ID_BYTES * piece[name].cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", F.substring("ids", start + 1, length))

    return sequences.select(
        "sequence_id", F.inline_outer(F.transform("pieces", with_ids))
    )


def _iter_pools(pieces: Iterable[Piece], target_tokens: int) -> Iterator[list[Piece]]:
    """Yield pools of about `target_tokens`. Each piece counts as at least 64 tokens, roughly its memory overhead."""
    pool, buffered_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        buffered_tokens += max(piece.length, 64)
        if buffered_tokens >= target_tokens:
            yield pool
            pool.clear()
            buffered_tokens = 0
    yield pool
