"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents for toxicity.

The CRF is trained on token labels. When only document labels are available, token labels are derived first: a token
in a toxic document is labelled toxic if its word and stems distinguish toxic documents from clean ones (see `cues`).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import (
    hash_spans,
    concat_utf8,
    pack_span_prefixes,
    find_runs,
    mix64,
)
from feedwright.llm.chain import fit_crf, forward_backward, minimise
from feedwright.llm.cues import detect_cue_tokens, logistic
from feedwright.llm.frames import join_narrow, map_texts

register_pickle_by_value(__name__)

THRESHOLD = 0.3

_SCORE_SCHEMA = "doc_id long, score double, predicted int, spans array<struct<start: long, end: long, score: double>>"
_MODEL_SCHEMA = "features array<long>, weights array<double>, bias double, coupling double, pooling array<double>"
_STEM_BYTES = (8, 7, 6, 5, 4, 3)
_SUFFIX_BYTES = 4
_LENGTH_SALTS = mix64(np.arange(9, dtype=np.uint64))
_MIN_MARGINAL = 0.02
_MAX_LOG_ODDS = 8.0

_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)
# Sequence length for each UTF-8 lead byte of the punctuation, symbol and emoji blocks.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


@dataclass(frozen=True)
class Tokens:
    """Word tokens for a batch of texts, stored as flat arrays.

    Each token has a text index (`owners`), a hash (`words`), and a packed prefix (`heads`) and suffix (`tails`).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, text_offsets = concat_utf8(texts)
        in_word = _IS_WORD_BYTE[data]
        lowercased = _LOWERCASE_TABLE[data]
        lead_offsets = np.flatnonzero(data >= 0xC2)
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            in_word.put(
                lead_offsets[data[lead_offsets] == lead_byte, None] + np.arange(length),
                False,
                mode="clip",
            )
        accent_offsets = lead_offsets[data[lead_offsets] == 0xC3] + 1
        lowercased[accent_offsets[data[accent_offsets] < 0x9F]] += 0x20

        starts, ends = find_runs(in_word)
        lengths = ends - starts
        hashes = hash_spans(lowercased, starts, lengths)
        prefixes = pack_span_prefixes(lowercased, starts, lengths)
        suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
        suffixes = pack_span_prefixes(lowercased, ends - suffix_lengths, suffix_lengths)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        return cls(
            data, text_offsets, starts, ends, text_indices, hashes, prefixes, suffixes
        )

    def forms(self) -> Iterator[np.ndarray]:
        """Yield word hashes, then stems of decreasing length. A salt distinguishes stems of different lengths."""
        yield self.words
        for size in _STEM_BYTES:
            yield (self.heads & np.uint64(256**size - 1)) ^ _LENGTH_SALTS[size]

    def features(self) -> Iterator[np.ndarray]:
        yield from self.forms()
        yield self.tails

    @property
    def follows(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) == 0

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=len(self.text_starts) - 1)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, starts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights for the features observed on toxic tokens. All other features have zero weight.

    `pooling` weights the summary statistics of a text's marginals. With the default, the score is the probability that
    any token is toxic.
    """

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float
    pooling: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)

    @classmethod
    def blank(cls) -> "ToxicityModel":
        """Return an empty model that tags no tokens."""
        return cls(pd.Index([], np.uint64), np.empty(0), -np.inf, 0.0)

    @classmethod
    def from_tokens(
        cls, tokens: Tokens, is_toxic: np.ndarray, penalty: float = 0.3
    ) -> "ToxicityModel":
        """Fit the CRF on per-token labels."""
        vocabulary = pd.Index(
            np.unique([feature[is_toxic] for feature in tokens.features()])
        )
        if vocabulary.empty:
            return cls.blank()
        return cls(
            vocabulary,
            *fit_crf(
                *_feature_occurrences(tokens, vocabulary),
                is_toxic,
                tokens.follows,
                penalty,
            ),
        )

    def calibrated(
        self, tokens: Tokens, is_toxic_text: np.ndarray, penalty: float = 1.0
    ) -> "ToxicityModel":
        """Fit `pooling` on text labels by logistic regression, with an L2 `penalty` towards its current value."""
        features = _pooling_features(tokens, self.marginals(tokens))
        prior = np.array(self.pooling)

        def loss_and_gradient(pooling: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ pooling
            delta = pooling - prior
            loss = (
                np.logaddexp(0, logits).sum()
                - logits[is_toxic_text].sum()
                + penalty * delta @ delta / 2
            )
            return loss, (logistic(logits) - is_toxic_text) @ features + penalty * delta

        return replace(
            self, pooling=tuple(minimise(loss_and_gradient, prior, tolerance=1e-6))
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        token_indices, feature_indices = _feature_occurrences(tokens, self.features)
        scores = (
            np.bincount(
                token_indices, self.weights[feature_indices], len(tokens.starts)
            )
            + self.bias
        )
        return forward_backward(scores, self.coupling, tokens.follows).tagged

    def scores(self, tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
        is_scorable = (tokens.counts > 0) & (len(self.features) > 0)
        return (
            logistic(_pooling_features(tokens, marginals) @ self.pooling) * is_scorable
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on `docs`, using the `toxic` column (0 or 1) of `labels` joined on `doc_id`.

    Training uses a hash-based sample of at most `max_documents` untruncated texts and `max_bytes` in total, with 25% of
    each limit reserved for toxic documents. Null IDs, labels and texts are dropped, and conflicting labels resolve to
    toxic. If either class has no examples, the returned model tags nothing.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("lot"), "doc_id", "text"
    ).dropna()
    candidates = (
        texts.select("lot", "doc_id", F.octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    fractions = {True: 0.25, False: 0.75}
    class_samples = [
        candidates.where(F.col("toxic") == label)
        .orderBy("lot")
        .limit(int(max_documents * fraction))
        for label, fraction in fractions.items()
    ]

    byte_budget = {label: max_bytes * fraction for label, fraction in fractions.items()}
    hashes = {True: [], False: []}
    for row in sorted(
        class_samples[0].union(class_samples[1]).collect(), key=lambda row: row.lot
    ):
        if row.size <= byte_budget[row.toxic]:
            byte_budget[row.toxic] -= row.size
            hashes[row.toxic].append(f"{row.lot}L")
    if not all(hashes.values()):
        return ToxicityModel.blank()
    is_toxic, is_clean = (
        F.expr(f"lot IN ({', '.join(class_hashes)})")
        for class_hashes in hashes.values()
    )
    sample = (
        texts.where(is_toxic | is_clean)
        .select("lot", "text", is_toxic.alias("toxic"))
        .distinct()
    )
    fitted = sample.repartition(1).mapInArrow(_fit_sample, _MODEL_SCHEMA).collect()[0]
    features = pd.Index(np.array(fitted.features, np.int64).view(np.uint64))
    return ToxicityModel(
        features,
        np.array(fitted.weights),
        fitted.bias,
        fitted.coupling,
        tuple(fitted.pooling),
    )


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the model in a single task so that only its weights are collected to the driver."""
    sample = pa.concat_batches(list(batches)).sort_by("lot")
    tokens = Tokens.of(sample["text"])
    is_toxic_text = np.array(sample["toxic"])
    model = ToxicityModel.from_tokens(
        tokens, label_tokens(tokens, is_toxic_text)
    ).calibrated(tokens, is_toxic_text)
    yield pa.RecordBatch.from_pylist(
        [vars(model) | {"features": model.features.to_numpy().view(np.int64)}]
    )


def label_tokens(tokens: Tokens, is_toxic_text: np.ndarray) -> np.ndarray:
    """Derive token labels from text labels by marking cue tokens in toxic texts as toxic."""
    return (
        detect_cue_tokens(tokens.forms(), tokens.owners, is_toxic_text)
        & is_toxic_text[tokens.owners]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` and the toxic `spans` for each row of `docs`, without a shuffle.

    The score pools the marginals of all tokens in the text, and `predicted` is 1 if it is at least `threshold`. A span
    is a run of tokens whose marginals meet the threshold, with `start` and exclusive `end` offsets in code points and
    its maximum marginal as `score`. Texts that are null, empty or contain no words score 0. Duplicate rows and null IDs
    are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            marginals = model.marginals(tokens)
            scores = model.scores(tokens, marginals)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "score": scores,
                    "predicted": (scores >= threshold).astype(np.int32),
                    "spans": _spans(tokens, marginals, threshold),
                }
            )

    return map_texts(docs, score_batches, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop every `doc_id` that `score_toxicity` flags in any row. All columns and rows with null IDs are preserved."""
    toxic_ids = (
        score_toxicity(docs, model, threshold)
        .where("predicted = 1")
        .select("doc_id")
        .distinct()
    )
    return join_narrow(docs, toxic_ids, ["doc_id"], by=["text"], how="left_anti")


def _pooling_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build the pooling features for each text.

    The features are the log odds that any token is toxic, the log of the expected toxic token count, the log length
    weighted by the probability that any token is toxic, and an intercept. Small marginals are ignored because they
    would accumulate and inflate the scores of long texts.
    """
    counts = tokens.counts
    marginals = marginals * (marginals > _MIN_MARGINAL)
    evidence = np.bincount(
        tokens.owners, -np.log1p(-np.minimum(marginals, 1 - 1e-9)), len(counts)
    )
    expected_toxic = np.bincount(tokens.owners, marginals, len(counts))
    p_toxic = -np.expm1(-evidence)
    log_odds = np.log(np.expm1(np.clip(evidence, _MIN_MARGINAL, _MAX_LOG_ODDS)))
    return np.column_stack(
        [
            log_odds,
            np.log1p(expected_toxic),
            p_toxic * np.log1p(counts),
            np.ones(len(counts)),
        ]
    )


def _feature_occurrences(
    tokens: Tokens, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and feature index of each occurrence of a feature in `vocabulary`."""
    token_indices, feature_indices = [], []
    for indexer in map(vocabulary.get_indexer, tokens.features()):
        token_indices.append(np.flatnonzero(indexer >= 0))
        feature_indices.append(indexer[token_indices[-1]])
    return np.concatenate(token_indices), np.concatenate(feature_indices)


def _spans(tokens: Tokens, marginals: np.ndarray, threshold: float) -> pa.ListArray:
    tagged = np.flatnonzero(marginals >= threshold)
    is_span_start = (np.diff(tagged, prepend=-2) > 1) | ~tokens.follows[tagged]
    first_tokens = tagged[is_span_start]
    last_tokens = tagged[np.roll(is_span_start, -1)]
    text_indices = tokens.owners[first_tokens]
    starts, ends = tokens.code_points(
        np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]]), text_indices
    )
    max_scores = np.maximum.reduceat(marginals[tagged], np.flatnonzero(is_span_start))
    spans = pa.StructArray.from_arrays(
        [starts, ends, max_scores], ["start", "end", "score"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(tokens.text_starts))), spans
    )
