"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from feedwright.llm import pii, queries
from tests.llm.corpus import uses_python_udf, read_parquet_rows, table


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
)


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str | None]) -> list[list]:
    return [
        row.spans
        for row in sorted(
            pii.detect_pii(table(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_base_kinds_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"@.+-_ ()\n😀é\ufeff",
        "a",
        "b.c",
        "0",
        "00",
        "1.",
        "255",
        "256",
        "300.",
        "0000000000000000000007",
        "10.0.0.1",
        "x@y.org",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "+44",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += [f"1.2.3.{octet} {octet}.2.3.4" for octet in range(240, 1300, 7)] + [
        "😀 a@b.co 1.2.3.4 " * 700
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in queries.BASE_PII_KINDS
        ] == reference_spans(text), text


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "bank: DE89370400440532013000": [("iban", 1.0)],
        "bank: DE89370400440532013001": [],
        "my SSN is 219-09-9999": [("ssn", 0.7)],
        "part 219-09-9999": [],
        "my SSN is 666-09-9999": [],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456789": [],
        "call (555) 010-9999": [("local_phone", 0.6)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "4111 1111 1111 1111 12/30": [("joined_card", 0.7)],
        "+1 (555) 010-9999 4111111111111111": [
            ("joined_phone", 0.7),
            ("joined_card", 0.7),
        ],
        "version 1.2.3.4": [("ip", 0.5)],
        "1.2.3.4 was the client": [("ip", 1.0)],
        "7" * 200_000
        + " "
        + "a" * 200_000
        + " a"
        + ".b" * 50_000
        + " z@y"
        + ".x" * 50_000: [("email", 0.8)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_masking_preserves_non_pii_text_and_handles_edge_cases(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "\ufeff😀 a@b.co\ufeff é 1.2.3.4", "\ufeff😀 [EMAIL]\ufeff é [IP]"),
        (3, "1.2.3.4@b.co!", "[EMAIL]!"),
        (3, "1.2.3.4@b.co!", "[EMAIL]!"),
        (4, "nothing in 2020", "nothing in 2020"),
        (5, "é a@b.co " * 20_000, "é [EMAIL] " * 20_000),
    ]
    docs = table(spark, cases, "doc_id long, text string, expected string")
    masked = pii.mask_pii(docs)
    assert masked.columns == docs.columns and not uses_python_udf(masked)
    assert [row.text == row.expected for row in masked.collect()] == [True] * len(cases)
    assert sorted(len(row.spans) for row in pii.detect_pii(docs).collect()) == [
        0,
        0,
        0,
        2,
        2,
        2,
        20_000,
    ]
    assert pii.detect_pii(table(spark, [])).collect() == []


def test_corpus_report_matches_reference_spans(spark, data_root):
    report = {
        row.doc_id: row
        for row in queries.pii_spans(spark, f"{data_root}/sf0.01").collect()
    }
    for doc in read_parquet_rows(data_root, "documents", "sf0.01"):
        spans, row = reference_spans(doc["text"]), report.pop(doc["doc_id"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_KINDS
        ]
    assert not report
