"""Batch tokenization with a per-word cache, so each distinct word is tokenized only once."""

from collections.abc import Iterable
from itertools import repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from formcast.llm.arrays import binary_array
from formcast.llm.text import NOT_SPACE, Words, to_utf8_buffers

_MAX_CACHED_WORDS = 2**20
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = f"^[{_LETTERS}]+$"
_LETTER_BYTES = bytes(bytes([value]).isalpha() for value in range(256))
_PUNCTUATION_BYTES = bytes(value in b".,;:!?" for value in range(256))
# Exercises every fast-path optimization to detect tokenizers that are incompatible with it.
_PROBE_TEXT = f"It's a\ttest,  Of\r\nwhite... \x0b space\x0c: 12 3.4 ́é ΟΔΟΣ 語 e.g. a!'s b?; c:d {_LETTERS}\n"


class TokenEncoder:
    """Encodes texts to the same token ids as the tokenizer, without special tokens.

    A byte-level tokenizer that lowercases, drops whitespace and splits letters from punctuation
    encodes each word independently. For these tokenizers, token ids are cached per word and
    alphabetic words go directly to the underlying model. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._as_model_input = {
            ord(letter): pre_tokenize(letter.lower())[0][0] for letter in _LETTERS
        }
        self._forget()
        self._by_word = np.array_equal(
            self._encode([_PROBE_TEXT])[0], self._from_words(pa.array([_PROBE_TEXT]))[0]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._from_words(texts)
            if self._by_word
            else self._encode(texts.to_pylist())
        )

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(_separate_punctuation(texts), NOT_SPACE)
        dict_encoded = words.spelled().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids, offsets = to_utf8_buffers(
            binary_array(self._borders, self._ids)
            .take(cache_indices)
            .take(dict_encoded.indices)
        )
        return ids.view(self._ids.dtype), offsets[words.borders] // self._ids.itemsize

    def _entries(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        keys = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for rows, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode),
        ):
            cache_indices[rows] = len(self._known) + np.arange(len(rows))
            self._known.update(zip(keys[rows], cache_indices[rows].tolist()))
            ids, offsets = encode(
                words.take(rows).to_numpy(zero_copy_only=False).tolist()
            )
            self._borders = np.concatenate(
                [self._borders, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten_with_offsets(map(attrgetter("ids"), encoded))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = map(
            self._tokenizer.model.tokenize,
            " ".join(words).translate(self._as_model_input).split(),
        )
        return _flatten_with_offsets(map(map, repeat(attrgetter("id")), tokens))

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._borders = _flatten_with_offsets([])


def _separate_punctuation(texts: pa.Array) -> pa.BinaryArray:
    """Insert a space between a letter and trailing punctuation, so a word always has the same cache key."""
    data, offsets = to_utf8_buffers(texts)
    is_letter, is_punctuation = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_LETTER_BYTES, _PUNCTUATION_BYTES)
    )
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    return binary_array(
        offsets + np.searchsorted(split_points, offsets),
        np.insert(data, split_points, ord(" ")),
    )


def _flatten_with_offsets(
    sequences: Iterable[Iterable[int]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)
