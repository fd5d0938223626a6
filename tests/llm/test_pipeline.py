import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, read_parquet_rows, table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_cases(spark, data_root):
    # The insults and the email address are synthetic test data.
    rng = random.Random(17)
    original = generate_text(rng, 200)
    texts = {
        1: original,
        2: f"{original} more",
        3: original.upper(),
        4: "you worthless idiot and pathetic clown of a stupid moron",
        5: "write to someone@mail.example today",
        6: None,
        7: "",
        8: generate_text(rng, 30_000),
        None: "no id",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = table(spark, [*rows, rows[4]], DOCS_SCHEMA)
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        result = stage(spark, docs, f"{data_root}/sf0.01")
        outputs[name] = result.collect()
        docs = spark.createDataFrame(outputs[name], result.schema)

    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert ids["toxicity"] == Counter([1, 2, 3, 5, 5, 6, 7, 8, None])
    assert ids["near_duplicates"] == ids["pii"] == Counter([1, 5, 6, 7, 8, None])
    assert {(row.text, row.n_chars) for row in outputs["pii"] if row.doc_id == 5} == {
        ("write to [EMAIL] today", 22)
    }
    assert ids["mixing"] == Counter([1, 5, 8, None])
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == ids["mixing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_table(spark, data_root, name, stage):
    assert (
        stage(spark, table(spark, [], DOCS_SCHEMA), f"{data_root}/sf0.001").collect()
        == []
    )


def test_pipeline_end_to_end(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    copies = Counter(row.doc_id for row in pieces if row.start == 0)
    docs = read_parquet_rows(data_root, "documents")
    packed_texts = [doc["text"] for doc in docs if doc["doc_id"] in copies]
    assert len(docs) / 3 < len(packed_texts) == len(set(packed_texts))
    assert set(copies.values()) == {1, 2, 3}
