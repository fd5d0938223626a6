import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedwright.llm import packing, queries
from feedwright.llm.tokens import Encoder
from tests.llm.corpus import generate_text, read_parquet_rows, table


def vocabulary(name: str = queries.VOCABULARY_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = queries.VOCABULARY_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(7)
    parts = [
        *map(chr, range(256)),
        *"   \n'''ΣİẞK\u0301\u0338\u2003😀語",
        "'s",
        "'ll",
        "The",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += [
        "".join(rng.choices("aSté' .,!", k=rng.randint(0, 12))) for _ in range(5000)
    ]
    encoder = Encoder(Path(vocabulary(name)).read_text())
    assert encoder.by_word == by_word
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_decreasing_matches_brute_force(capacity):
    lengths = random.Random(8).choices(range(1, capacity + 1), k=500)
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_spaces.remove(best_fit)
        free_spaces.append(best_fit - length)
    windows = packing.best_fit_decreasing(lengths, capacity)
    assert sorted(item for window in windows for item in window) == list(range(500))
    assert sorted(
        capacity - sum(lengths[item] for item in window) for window in windows
    ) == sorted(free_spaces)


def test_packs_every_token_exactly_once_on_edge_cases(spark):
    rng = random.Random(9)
    rows = [(doc_id, generate_text(rng, rng.randint(0, 12))) for doc_id in range(300)]
    rows += [
        rows[5],
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, generate_text(rng, 20_000)),
    ]
    packed = packing.pack_documents(
        table(spark, rows), vocabulary(), end_id=1, window=24, pad_id=9, pool_windows=50
    )
    sequences = packed.collect()
    actual = Counter()
    expected = Counter()
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        expected.update(
            (doc_id, len(ids) + 1, position, token)
            for position, token in enumerate([*ids, 1])
        )
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == n_tokens and piece.start % 24 == 0
            n_tokens += piece.length
            indexed_tokens = enumerate(ids[piece.offset : n_tokens], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in indexed_tokens
            )
        assert n_tokens == sequence.n_tokens <= 24
        assert ids[n_tokens:] == (
            [] if n_tokens in (1, 2, 4, 8, 16) else [9] * (24 - n_tokens)
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert queries.pack_and_list_pieces(table(spark, [])).collect() == []


def test_report_has_correct_checksums_and_low_padding(spark, data_root):
    docs = read_parquet_rows(data_root, "documents", "sf0.01")
    ids = {
        doc["doc_id"]: [*tokens, 1]
        for doc, tokens in zip(docs, reference_token_ids([doc["text"] for doc in docs]))
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, f"{data_root}/sf0.01").collect():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
