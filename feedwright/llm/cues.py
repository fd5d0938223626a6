"""Detect cue words that distinguish positive documents from the rest, using only document-level labels.

A single rare word is weak evidence, but words that share a stem tend to behave alike. Words are therefore modeled as
the leaves of a tree of progressively shorter stems, where cue status rarely originates and is usually inherited. Two
passes of belief propagation give each word's exact posterior, so related words seen only once can pool their evidence.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import mix64

register_pickle_by_value(__name__)

# Fraction of a cue's occurrences that are in positive documents, and the minimum fraction expected of other words.
_PRECISION = 0.9
_MIN_PROBABILITY = 0.01
# Probability that a word or stem is a cue, given that its parent stem is one.
_INHERITANCE_PROBABILITY = 0.95
# Expected number of cues that originate among candidates of comparable frequency.
_ONSET_PRIOR = 0.3


def detect_cue_tokens(
    token_forms: Iterable[np.ndarray], doc_ids: np.ndarray, doc_labels: np.ndarray
) -> np.ndarray:
    """Return a mask of cue tokens. `token_forms` yields hashes of the words, then of progressively shorter stems.

    Occurrences of a word are deduplicated by neighboring tokens and by document, so copies and repeated lines add no
    evidence. A single document is never enough to establish a cue.
    """
    if not doc_labels[doc_ids].any():
        return np.zeros(len(doc_ids), bool)
    token_forms = iter(token_forms)
    hashes = next(token_forms)
    labels = doc_labels[doc_ids]
    word_ids, vocabulary = pd.factorize(hashes)
    occurrences = _first_occurrence_indices(
        mix64(mix64(np.roll(hashes, 1) + labels) ^ np.roll(hashes, -1)) ^ hashes
    )
    occurrences = occurrences[
        _first_occurrence_indices(
            word_ids[occurrences] * len(doc_labels) + doc_ids[occurrences]
        )
    ]
    node_ids = word_ids[occurrences]
    doc_ids = doc_ids[occurrences]
    labels = labels[occurrences]

    background_rate = np.clip(
        _background_marked_rate(node_ids, doc_ids, labels), _MIN_PROBABILITY, _PRECISION
    )
    likelihood_ratios = np.where(
        labels, _PRECISION / background_rate, (1 - _PRECISION) / (1 - background_rate)
    )
    evidence = np.bincount(node_ids, np.log(likelihood_ratios), len(vocabulary))
    levels = []
    for stems in (
        *(form[occurrences] for form in token_forms),
        np.zeros(len(occurrences), int),
    ):
        onset_logits = _onset_odds(node_ids, doc_ids, labels) + evidence
        inherit_logits = (
            np.log(_INHERITANCE_PROBABILITY / (1 - _INHERITANCE_PROBABILITY)) + evidence
        )
        parents = np.empty(len(evidence), int)
        parents[node_ids] = pd.factorize(stems)[0]
        levels.append((parents, logistic(onset_logits), logistic(inherit_logits)))
        message = (
            np.log1p(-_INHERITANCE_PROBABILITY)
            + np.logaddexp(0, inherit_logits)
            - np.logaddexp(0, onset_logits)
        )
        node_ids = parents[node_ids]
        evidence = np.bincount(parents, message)

    posterior = np.zeros(1)
    for parents, onset_probs, inherit_probs in reversed(levels):
        posterior = onset_probs + posterior[parents] * (inherit_probs - onset_probs)
    return posterior[word_ids] > 0.5


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _onset_odds(
    node_ids: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the prior log odds that a cue originates at each node. More competing candidates lower the prior."""
    counts = np.bincount(node_ids)
    num_candidates = np.cumsum(np.bincount(counts)[::-1])[::-1][counts]
    positives = node_ids[labels][
        _first_occurrence_indices((doc_ids * len(counts) + node_ids)[labels])
    ]
    return np.where(
        np.bincount(positives, minlength=len(counts)) > 1,
        np.log(_ONSET_PRIOR / num_candidates),
        -np.inf,
    )


def _background_marked_rate(
    word_ids: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Estimate each occurrence's background positive rate from the leave-one-out rates of the words in its document.

    If a language or topic is often labeled positive, this keeps its ordinary words from being treated as cues.
    """
    loo_counts = np.bincount(word_ids)[word_ids] - 1
    loo_rates = (np.bincount(word_ids, labels)[word_ids] - labels) / np.maximum(
        loo_counts, 1
    )
    return (np.bincount(doc_ids, loo_rates)[doc_ids] + labels) / (
        np.bincount(doc_ids, loo_counts > 0)[doc_ids] + 1
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~pd.Index(values).duplicated())
