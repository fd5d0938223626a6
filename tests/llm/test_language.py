import random

import numpy as np
import pytest

from feedwright.llm import language, queries
from feedwright.llm.gru import PAD, ByteGru
from tests.llm.corpus import generate_text, read_parquet_rows, table

DOCS_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages with the same letters, so that only character order distinguishes them.
SYLLABLES = {"forth": "abc def", "back": "cba fed"}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(np.float64) for weights in ByteGru.random(4, 3, rng))
    )
    windows = rng.integers(97, 101, (7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[:, labels, np.arange(5)][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_predictions():
    network = ByteGru.random(4, 3, np.random.default_rng(0))
    text = list(b"text")
    padded = network.label(np.array(text + [PAD] * 3)[:, None])
    assert padded[:4] == pytest.approx(network.label(np.array(text)[:, None]), abs=1e-6)
    assert not padded[4:].any()


def test_model_learns_byte_order_and_handles_edge_cases(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    model = language.fit_language_model(
        table(spark, [*rows, (50, None, "xx"), (51, "abc", None)], DOCS_SCHEMA),
        steps=60,
    )
    mixed_text = f"{generate_text(rng, 10_000, SYLLABLES['forth'])} {generate_text(rng, 30_000, SYLLABLES['back'])}"
    texts = [
        (1, None),
        (2, ""),
        (3, "12 😀"),
        (4, "abcdef"),
        (4, "abcdef"),
        (5, mixed_text),
        (None, "fedcba"),
    ]
    predictions = (
        language.identify_languages(table(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["back", "forth"]
    assert [row.lang_pred for row in predictions] == [
        "back",
        "und",
        "und",
        "und",
        "forth",
        "forth",
        "back",
    ]
    assert (
        predictions[-1].probabilities == pytest.approx([0.75, 0.25], abs=0.03)
        and predictions[1].score == 0
    )
    assert language.identify_languages(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = language.fit_language_model(table(spark, rows, DOCS_SCHEMA))
    assert (
        language.identify_languages(table(spark, [(1, "text")]), model).first()[1:3]
        == expected
    )


def test_held_out_accuracy(spark, data_root):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(data_root, "documents", "sf0.01")
    }
    report = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(report) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        > 0.97
    )
