"""Identify the language of documents with a byte-level recurrent network.

Each text is split into consecutive windows that cover it, so texts of any length can be packed into full batches. The
network classifies every byte, and mean pooling over all bytes gives the document's language distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import lengths_to_offsets, concat_utf8, expand_ranges
from feedwright.llm.frames import map_texts
from feedwright.llm.gru import PAD, ByteGru

register_pickle_by_value(__name__)

UNDETERMINED = "und"
WINDOW = 64
CHUNK_BYTES = 2048
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, probabilities array<double>"
)
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.04
_INFERENCE_BATCH_SIZE = 512
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, skipping rows where either is null or the text has no letters.

    The network is trained on a hash-based sample of at most `max_documents` rows, stratified evenly by language. Each
    row contributes at most `CHUNK_BYTES` bytes from a random offset. The model is deterministic regardless of row
    order. Raises `ValueError` if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    sample = _sample(docs, max_documents, seed)
    languages, first_rows, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteGru.random(units, len(languages), rng)
    if len(languages) > 1:
        data, offsets = concat_utf8(sample["excerpt"].combine_chunks())

        def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            while True:
                labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
                rows = first_rows[labels] + rng.integers(counts[labels])
                # Truncate some windows to simulate very short documents.
                lengths = np.minimum(rng.integers(4, 4 * WINDOW, len(rows)), WINDOW)
                lengths = np.minimum(lengths, offsets[rows + 1] - offsets[rows] - 1)
                starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths)
                yield _windows(data, starts, starts + lengths), labels

        network.train(
            generate_batches(), np.linspace(_LEARNING_RATE, 0, steps, endpoint=False)
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, its `score`, and the `probabilities` of all the model's languages.

    Predictions use only the text, without truncation, and need no shuffle. A text that is null, empty or has no
    letters is labelled `und` with zero scores, as is every text if the model has no languages. Ties are broken by
    language in code point order. Duplicate rows and rows with null ids each produce an output row. Other columns are
    ignored, and empty input returns an empty result.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probabilities = np.zeros((len(batch), len(model.languages)))
            predictions = np.full(len(batch), len(model.languages))
            valid_rows = np.flatnonzero(pc.match_substring_regex(batch["text"], r"\pL"))
            if model.languages and len(valid_rows):
                probabilities[valid_rows] = _pooled_probabilities(
                    batch["text"].take(valid_rows), model.network
                )
                predictions[valid_rows] = probabilities[valid_rows].argmax(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "lang_pred": label_names.take(predictions),
                    "score": probabilities.max(axis=1, initial=0),
                    "probabilities": pa.array(
                        list(probabilities), pa.list_(pa.float64())
                    ),
                }
            )

    return map_texts(docs, predict_batches, _PREDICTION_SCHEMA)


def _sample(docs: DataFrame, max_documents: int, seed: int) -> pa.Table:
    labelled = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages"
        )
    fractions = F.map_from_arrays(
        F.lit([row.lang for row in counts]).cast("array<string>"),
        F.lit([max_documents / len(counts) / row["count"] for row in counts]).cast(
            "array<double>"
        ),
    )
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLING_BUCKETS))
    start = F.pmod(
        F.hash("doc_id"), F.greatest(F.octet_length("text") - CHUNK_BYTES + 1, F.lit(1))
    )
    sampled = labelled.withColumn(
        "lot", bucket / _SAMPLING_BUCKETS / fractions[F.col("lang")]
    ).where("lot < 1")
    excerpts = sampled.where(F.col("text").rlike(r"\p{L}")).select(
        "lot",
        "lang",
        F.substring(F.col("text").cast("binary"), start + 1, CHUNK_BYTES).alias(
            "excerpt"
        ),
    )
    sample = excerpts.orderBy(*excerpts.columns).limit(max_documents).toArrow()
    return sample.sort_by("lang")


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    indices = starts + np.arange(WINDOW)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PAD))


def _pooled_probabilities(texts: pa.Array, network: ByteGru) -> np.ndarray:
    data, offsets = concat_utf8(texts)
    n_windows = -(-(np.diff(offsets) - 1) // WINDOW)
    starts = np.repeat(offsets[:-1], n_windows) + WINDOW * expand_ranges(
        np.zeros_like(n_windows), n_windows
    )
    ends = np.repeat(offsets[1:] - 1, n_windows)
    batches = (
        slice(i, i + _INFERENCE_BATCH_SIZE)
        for i in range(0, len(starts), _INFERENCE_BATCH_SIZE)
    )
    window_sums = [
        network.label(_windows(data, starts[batch], ends[batch])).sum(axis=0).T
        for batch in batches
    ]
    text_sums = np.add.reduceat(
        np.concatenate(window_sums),
        lengths_to_offsets(n_windows)[:-1],
        dtype=np.float64,
    )
    return text_sums / text_sums.sum(axis=1, keepdims=True)
