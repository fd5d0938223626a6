"""Encode batches of text into token IDs with a `tokenizers` vocabulary, caching the results for common words."""

import re
from collections.abc import Callable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4

_MAX_CACHED_WORD_BYTES = 48
_LATIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;?]*)$"
_LATIN_LETTERS = [
    letter for letter in map(chr, range(256)) if re.fullmatch(_LATIN_WORD, letter)
]
_PROBE_TEXTS = (
    " It's  1984,\tisn't\r\nit?\n\n(Yes!) \x0b x\x0cy  ",
    "e \u0301 ΟΔΟΣ ΟΔΟΣ. 日本 語 of the New York a b c 1 2 . .",
    " ".join(f"{letter} a{letter}{letter}b," for letter in _LATIN_LETTERS),
    " ".join(f"Word{mark} word{mark * 3}" for mark in "!\"#$%&'()*+,-./:;?"),
)


class _WordCache:
    """Cache of packed token IDs keyed by word bytes. It is cleared when full, which is cheaper than LRU eviction."""

    def __init__(self, capacity: int):
        self._known: dict[bytes, bytes] = {}
        self._capacity = capacity

    def ids_of(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        def encode_and_cache(word: bytes) -> bytes:
            if len(cache) >= self._capacity:
                cache.clear()
            ids = encode(word.decode(errors="replace"))
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = ids
            return ids

        cache = self._known
        dict_encoded = words.dictionary_encode()
        ids = [
            cache.get(word) or encode_and_cache(word)
            for word in _as_bytes(dict_encoded.dictionary)
        ]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)


class Encoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, as little-endian 32-bit integers.

    Many tokenizers drop whitespace and split letters from punctuation, so a text can be encoded one word at a time.
    Probe texts check whether that holds for this tokenizer. If so, the IDs of recent words are cached, and plain Latin
    words are passed directly to the tokenizer's model. Otherwise, each text is encoded as a whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = [self._spelling(chr(code)) for code in range(256)]
        self._folds_case = all(
            self._spelling(letter) == self._spelling(letter.lower())
            for letter in _LATIN_LETTERS
        )
        self._letters = _WordCache(340_000)
        self._others = _WordCache(80_000)
        added = [
            f"a{token.content} {token.content}."
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([*_PROBE_TEXTS, *added])
        self.by_word = self._encode_by_word(probes) == self._encode_whole(probes)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        return [
            self._encode_text(text.decode(errors="replace"))
            for text in _as_bytes(texts)
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        matches = pc.extract_regex(words.dictionary, _LATIN_WORD)
        letters = pc.struct_field(matches, "letters").fill_null("")
        letter_ids = self._letters.ids_of(
            pc.utf8_lower(letters) if self._folds_case else letters,
            self._encode_letters,
        )
        other_ids = self._others.ids_of(
            pc.coalesce(pc.struct_field(matches, "marks"), words.dictionary),
            self._encode_text,
        )
        ids = pc.binary_join_element_wise(letter_ids, other_ids, b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_letters(self, letters: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spellings))
            ]
        )

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelling(self, letter: str) -> str:
        """Return the letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
