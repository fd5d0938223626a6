import random
import re
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import quality, queries
from tests.llm.corpus import (
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    table,
    words,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_distance(p, q) -> float:
    p, q = np.array(p) / sum(p), np.array(q) / sum(q)
    kl_divergences = [
        dist[dist > 0] @ np.log2(2 * dist[dist > 0] / (p + q)[dist > 0])
        for dist in (p, q)
    ]
    return np.sqrt(np.mean(kl_divergences))


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(
                [*"ab#😀\u00a0\u2028", *"    \n\n\r\t\v"], k=rng.randint(0, 200)
            )
        )
        for _ in range(400)
    ]
    texts += [None, "", " \n ", "a a a", "a a a a", generate_text(rng, 80_000)]
    rows = [
        (doc_id, text, rng.choice(["x", None])) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "no id", None)]
    docs = table(spark, rows, DOCS_SCHEMA)
    assessed = quality.assess_quality(docs, quality.fit_references(docs))
    assert not uses_python_udf(assessed)
    assert Counter(row[:7] for row in assessed.collect()) == Counter(
        (row[0], *reference_counts(row[1])) for row in rows
    )


def test_distances_match_reference_and_only_reject_long_documents(spark):
    reference = quality.LanguageReference(
        "x", [0.8, 0.2, 0, 0, 0, 0, 0, 0], ["of", "the"], [0.1, 0.2]
    )
    short_text = "of É 12 ... ! #€ "
    rules = quality.QualityRules(min_words=1, max_repeat_percent=100)
    docs = table(spark, [(1, short_text), (2, short_text * 50)])
    short_row, long_row = sorted(
        quality.assess_quality(docs, [reference], rules).collect()
    )
    assert short_row.class_distance == pytest.approx(
        reference_distance([2, 6, 1, 2, 3, 1, 1, 1], reference.class_shares)
    )
    assert short_row.word_distance == pytest.approx(
        reference_distance([1, 0, 5], [0.1, 0.2, 0.7])
    )
    assert short_row.kept and not long_row.kept


def test_empty_table_and_no_references(spark):
    assert quality.fit_references(table(spark, [], DOCS_SCHEMA)) == []
    assert quality.assess_quality(table(spark, []), []).collect() == []
    row = quality.assess_quality(
        table(spark, [(1, generate_text(random.Random(1), 80))]), []
    ).first()
    assert row.kept and row.class_distance is None


def test_quality_filter_agrees_with_labels(spark, data_root):
    report = {
        row.doc_id: row
        for row in queries.document_quality(spark, f"{data_root}/sf0.01").collect()
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    for label in (0, 1):
        rows = [
            report[row["doc_id"]]
            for row in read_parquet_rows(data_root, "labels", "sf0.01")
            if row["quality"] == label
        ]
        assert (
            np.mean([row.kept == label for row in rows if not row.base_failed]) > 0.95
        )
