"""Array helpers for processing Arrow batches of text within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20

_ROW_OVERHEAD = 64
_LONG_SPAN = 64
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of `text` each to bound memory usage. Rows are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD
        )
        total_bytes = end_offsets.max(initial=0)
        splits = np.searchsorted(
            end_offsets,
            np.linspace(0, total_bytes, round(total_bytes / target_bytes) + 1)[1:-1],
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *splits, len(batch)])
            if end > start
        )
    # Python workers are reused across tasks, and their allocators would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null `texts`, each terminated by a newline, and their offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = mix64(
        mix64(lengths.astype(np.uint64)) ^ pack_span_prefixes(data, starts, lengths)
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        chunks = pack_span_prefixes(
            data, starts[remaining] + offset, lengths[remaining] - offset
        )
        hashes[remaining] = mix64(hashes[remaining] ^ chunks)
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
