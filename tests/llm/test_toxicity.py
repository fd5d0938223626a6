import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from feedwright.llm import queries, toxicity
from feedwright.llm.chain import fit_crf, forward_backward
from tests.llm.corpus import generate_text, read_parquet_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 11)
    has_previous = np.arange(11) % 7 > 0
    labellings = np.array(list(product([0, 1], repeat=11)))
    pairs = (labellings[:, 1:] * labellings[:, :-1] * has_previous[1:]).sum(axis=1)
    weights = np.exp(labellings @ scores + 1.5 * pairs)
    posterior = forward_backward(np.tile(scores, 40), 1.5, np.tile(has_previous, 40))
    assert posterior.tagged == pytest.approx(
        np.tile(weights @ labellings / weights.sum(), 40)
    )
    assert posterior.tagged_pairs == pytest.approx(40 * weights @ pairs / weights.sum())
    assert posterior.log_partition == pytest.approx(40 * np.log(weights.sum()))


def test_crf_learns_coupling_from_consecutive_tags():
    no_features = np.empty(0, int)
    positions = np.arange(2000)
    _, bias, coupling = fit_crf(
        no_features, no_features, positions % 50 < 5, positions > 0, penalty=0.1
    )
    assert coupling > 3 and bias < -3


def derived_cues(toxic: list[str], clean: list[str]) -> set[str]:
    tokens = toxicity.Tokens.of(pa.array(toxic + clean))
    labelled = toxicity.label_tokens(tokens, np.arange(len(toxic + clean)) < len(toxic))
    spans = zip(tokens.starts[labelled], tokens.ends[labelled])
    return {tokens.data[start:end].tobytes().decode() for start, end in spans}


def test_singleton_words_with_shared_prefix_are_cues():
    # Words that begin with "zorg" are placeholders for insults.
    rng = random.Random(1)
    insults = [f"zorg{suffix}" for suffix in "abcdefgh"]
    toxic = [
        " ".join(f"{generate_text(rng, 30)} {insult}" for insult in group)
        for group in (insults[:4], insults[4:])
    ]
    assert derived_cues(toxic, [generate_text(rng, 120) for _ in range(40)]) == set(
        insults
    )


def test_language_seen_only_in_toxic_texts_is_not_a_cue():
    # "zorg" is a placeholder for an insult; a different syllable set simulates another language.
    rng = random.Random(2)
    toxic = [
        f"{generate_text(rng, 60)} zorg {generate_text(rng, 60)}" for _ in range(8)
    ]
    foreign = [generate_text(rng, 300, "ba xo qui fen wu jy") for _ in range(6)]
    assert derived_cues(
        toxic + foreign, [generate_text(rng, 120) for _ in range(80)]
    ) == {"zorg"}


def test_duplicates_of_one_toxic_text_yield_no_cues():
    rng = random.Random(3)
    duplicated_text = (
        " ".join(f"{generate_text(rng, 10)} rare{suffix}" for suffix in "abcdefgh")
        + " ka"
    )
    assert (
        derived_cues(
            [duplicated_text] * 10, [generate_text(rng, 120) for _ in range(80)]
        )
        == set()
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    # Words that begin with "zorg" are placeholders for insults.
    rng = random.Random(5)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            f"{generate_text(rng, 15)} {'zorg' * is_toxic}{generate_text(rng, 1)}"
            for _ in range(3)
        )

    docs = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (300, None),
        (301, ""),
        (None, "x"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(302)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return toxicity.fit_toxicity_model(
        table(spark, docs + docs[:3]), table(spark, labels, LABELS_SCHEMA)
    )


def test_detects_toxic_spans_and_handles_edge_cases(spark, model):
    long_text = generate_text(random.Random(6), 100_000)
    toxic_text = "é😀 kato “ZORGKA zorgto”, mira zorgmi"
    texts = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, toxic_text),
        (4, toxic_text),
        (5, long_text),
        (6, long_text + " zorgka to" * 3),
    ]
    docs = table(spark, [*texts, (None, toxic_text)])
    predictions = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in predictions] == [1, 0, 0, 0, 1, 1, 0, 1]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0]
    assert [toxic_text[span.start : span.end] for span in predictions[0].spans] == [
        "ZORGKA zorgto",
        "zorgmi",
    ]
    assert predictions[-1].spans[0].start == len(long_text) + 1

    filtered_docs = toxicity.drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns and {
        row.doc_id for row in filtered_docs.collect()
    } == {1, 2, 3, 5, None}
    assert toxicity.drop_toxic(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_training_data_yields_no_spans(spark, labels):
    docs = table(spark, [(1, "some words")])
    model = toxicity.fit_toxicity_model(
        docs.union(table(spark, [(2, "")])), table(spark, labels, LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(docs, model).collect() == [(1, 0, 0, [])]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_precision_and_recall(spark, data_root, scale):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_rows(data_root, "labels", scale)
    }
    report = (
        queries.document_toxicity(spark, f"{data_root}/{scale}")
        .where("held_out")
        .collect()
    )
    predicted, actual = np.array(
        [
            (row.predicted, true_labels[row.doc_id])
            for row in report
            if row.doc_id in true_labels
        ],
        bool,
    ).T
    assert actual[predicted].mean() > 0.85 and predicted[actual].mean() > 0.85
