"""Column expression helpers for operators that use only built-in Spark functions. All run in linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 128
_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would recompute it per element inside an array function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of counts.

    Appending to an array copies it, so the scan runs in small blocks, each seeded with the result of the previous ones.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, seed: Column) -> Column:
        return F.aggregate(
            items,
            F.array(seed),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, zero, lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(totals, zero), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, _SCAN_BLOCK),
            )
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substrings of `text` for an array of (`start`, `end`) code point spans.

    `substring` scans a string from the beginning, so the spans are sliced from a fixed-width encoding instead.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return F.decode(
            F.concat(F.lit(_UTF32_BOM), F.substring(utf32, 4 * start + 1, 4 * length)),
            "UTF-32",
        )

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
