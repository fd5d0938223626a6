"""Detect and mask personally identifiable information (PII) using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower each span's score. Spans that meet the threshold are reported.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.expressions import bind, extract_spans, array_scan, array_sum
from feedwright.llm.frames import spread, prepare_texts

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CARD_WORDS = ("card", "credit", "debit", "expires")
_PHONE_WORDS = ("call", "fax", "mobile", "phone", "tel")
_SPANS_TYPE = (
    "array<struct<start: long, rank: int, end: long, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. `hint` is a cheap regex prefilter; texts that don't match it are skipped."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    hint: str = "[0-9]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    return array_sum(
        F.transform(
            F.split(digits, ""),
            lambda digit, index: apply_weight(digit.cast("int"), index),
        )
    )


def _passes_luhn(min_len: int, max_len: int) -> Callable[[Column], Column]:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_len, max_len) & (
            _weighted_digit_sum(F.reverse(digits), apply_weight) % 10 == 0
        )

    return lambda match: bind(_digits(match), is_valid)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char < "A", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _passes_routing_checksum(match: Column) -> Column:
    return (
        _weighted_digit_sum(
            match, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
        )
        % 10
        == 0
    )


def _has_valid_octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs of one
# character class. Base scores of 0.7 or more meet the default threshold in any context; the rest need a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.8,
        ("contact", "e-mail", "email", "mail", "write"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.7,
        ("address", "client", "host", "ip"),
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn(14, 19), 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(10, 15),
        0.7,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _passes_mod_97,
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    # The recognizers above reject adjacent numbers, such as a card and its expiry date, as a single invalid match.
    Recognizer(
        "joined_card",
        r"[2-6](?<![0-9].)(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?=[ -][0-9])"
        r"|[2-6](?<=[0-9][ -].)[0-9]{14,15}(?![0-9])",
        _passes_luhn(15, 16),
        0.7,
        _CARD_WORDS,
    ),
    Recognizer(
        "joined_phone",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?=[ ().-]++[0-9])",
        F.isnotnull,
        0.7,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.4,
        ("social security", "ssn"),
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
        _passes_routing_checksum,
        0.3,
        ("aba", "routing"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.(-].|[0-9] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        lambda match: F.length(_digits(match)).between(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return `doc_id` and the PII `spans`, an array of (`kind`, `start`, `end`, `score`), for each row of `docs`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, with ties broken by the order of
    `recognizers`. Matches of one kind are leftmost and non-overlapping; a match that fails validation is dropped
    without retrying its substrings. Texts are never truncated. Null or empty text has no spans. Duplicate rows and
    rows with null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    return prepare_texts(docs).select(
        "doc_id", _detect_spans(F.col("text"), threshold, recognizers).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span that `detect_pii` reports in `docs` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one mask, using the first span's kind. All rows and other columns are preserved.
    Texts without spans, including nulls, are unchanged.
    """
    text = F.col("text")
    masked = bind(
        _detect_spans(text, threshold, recognizers),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return spread(docs).withColumn("text", masked)


def _detect_spans(
    text: Column, threshold: float, recognizers: Sequence[Recognizer]
) -> Column:
    by_hint: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_hint.setdefault(recognizer.hint, []).append(
            _scored_matches(text, recognizer, rank)
        )
    empty = F.array().cast(_SPANS_TYPE)
    matches = F.concat(
        *(
            F.when(text.rlike(hint), F.concat(*cols)).otherwise(empty)
            for hint, cols in by_hint.items()
        )
    )
    return F.transform(
        F.sort_array(F.filter(matches, lambda span: span["score"] >= threshold)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def _scored_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return scored spans. Spark doesn't expose match offsets, so they come from cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            score = F.when(
                recognizer.confirm(match),
                bind(context, lambda ctx: _score(recognizer, ctx)),
            )
            return F.struct(
                end - F.length(match), F.lit(rank), end, F.lit(recognizer.kind), score
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(array_scan(offset_deltas, operator.add), build_span).cast(
            _SPANS_TYPE
        )

    def locate_matches_if_any(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches_if_any
    )


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.supporting_words)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(max_ends: Column) -> Column:
        """Interleave unmasked text with masks. `max_ends[i]` is the maximum end offset of the spans before span i."""
        starts = F.array_append(spans["start"], F.length(text).cast("long"))
        gaps = F.zip_with(
            max_ends,
            starts,
            lambda start, end: F.struct(
                start.alias("start"), F.greatest(start, end).alias("end")
            ),
        )
        masks = F.transform(
            spans,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.format_string("[%s]", F.upper(span["kind"])),
            ),
        )
        return F.array_join(
            F.zip_with(
                extract_spans(text, gaps),
                masks,
                lambda gap, mask: F.concat_ws("", gap, mask),
            ),
            "",
        )

    return bind(
        F.array_prepend(array_scan(spans["end"], F.greatest), F.lit(0).cast("long")),
        build_masked_text,
    )
