"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each sliding window
of a document is compressed with both, and features are derived from the bytes the toxic one saves.

A toxic document is mostly non-toxic prose, so two steps reduce the noise from incidental matches.
First, text is encoded so that only word prefixes can match. Second, each dictionary is trained only
on discriminative content: the toxic one on words that non-toxic documents lack, and the non-toxic
one on prefixes that would otherwise be false positives for the toxic one.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from formcast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
)
from formcast.llm.learning import (
    SampleLimits,
    fit_logistic,
    labelled_sample,
    log_loss,
    sigmoid,
)
from formcast.llm.string_runs import slice_strings, sort_keys
from formcast.llm.text import (
    ALPHANUMERIC,
    Words,
    chunk_slices,
    normalize_texts,
    score_texts,
    to_utf8_buffers,
)

_CODE_DTYPE = np.uint16
_WORD_SEPARATOR = bytes(2)
_WINDOW_BYTES = 224
_WINDOW_STEP = 200
# Pad windows with a repeated byte. Poorly compressible blocks are stored raw, which would hide savings.
_PADDED_BYTES = 256
_MATCH_BYTES = 6
# A prefix indicates toxicity if it is this many times more frequent in toxic texts, and significantly so.
_MIN_RATE_RATIO = 20
_MIN_SURPRISAL = 6.0
_THRESHOLDS = range(1, 11)
_FOLDS = 4
# When labels are scarce, the prior treats compression savings as evidence of toxicity.
_PRIOR_WEIGHTS = np.array([3.0, 1.0, 0.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-window savings threshold and logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        savings = _PrefixEncodedTexts(texts).savings(
            np.arange(len(texts)), self.toxic, self.ordinary
        )
        return sigmoid(_compression_features(*savings, self.threshold) @ self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    dictionary_bytes: int = 2**16,
) -> ToxicityModel:
    """Train on a sample, limited by `bound`, of the documents that have a `label` (1 is toxic).

    The threshold and weights are calibrated on out-of-fold compression savings. If there are no
    toxic labels, every score is below 0.5. If there are no labels at all, every score is 0.5.
    """
    texts, is_toxic = labelled_sample(docs, labels, bound)
    sample = _PrefixEncodedTexts(texts)
    # NumPy cannot reuse memory freed by Arrow until the pool releases it to the OS.
    pa.default_memory_pool().release_unused()
    rows = sample.without_near_copies(is_toxic)
    folds = [rows[fold::_FOLDS] for fold in range(_FOLDS)]
    doc_freqs = [
        np.stack(
            [
                sample.texts_with(fold[is_toxic[fold] == label])
                for label in (True, False)
            ]
        )
        for fold in folds
    ]
    neg_pos_ratio = ((~is_toxic[rows]).sum() + 1) / (is_toxic[rows].sum() + 1)

    def fit_dictionaries(holdout_freqs: np.ndarray | int) -> tuple[bytes, bytes]:
        return _build_dictionaries(
            sample, *(sum(doc_freqs) - holdout_freqs), neg_pos_ratio, dictionary_bytes
        )

    fold_savings = [
        sample.savings(fold, *fit_dictionaries(freqs))
        for fold, freqs in zip(folds, doc_freqs)
    ]
    y_true = is_toxic[np.concatenate(folds)]

    def calibrate(threshold: int) -> tuple[float, int, np.ndarray]:
        features = np.vstack(
            [_compression_features(*savings, threshold) for savings in fold_savings]
        )
        weights = fit_logistic(features, y_true, _PRIOR_WEIGHTS)
        return log_loss(features @ weights, y_true), threshold, weights

    _, threshold, weights = min(map(calibrate, _THRESHOLDS))
    return ToxicityModel(*fit_dictionaries(0), threshold, weights)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add or replace `column` with the probability that each row's full text is toxic.

    Null text is scored as an empty string. Ids are ignored, so rows with null or duplicate ids are
    kept. An empty input produces an empty output.
    """
    return docs.withColumn(column, score_texts(model))


class _PrefixEncodedTexts:
    """Texts with each byte of a word, including its terminator, encoded as a hash of the prefix ending there.

    A word's codes are written in reverse, so the compressor finds the longest match first.
    `codes` and `beginnings` have one entry per byte of each distinct word, and `firsts` holds
    each word's start offset.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        word_chunks = []
        word_counts = []
        for chunk in chunk_slices(texts):
            words = Words(normalize_texts(texts[chunk]), ALPHANUMERIC)
            word_chunks.append(words.spelled())
            word_counts.extend(np.diff(words.borders))
        dict_encoded = (
            pa.chunked_array(word_chunks, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        self._words = dict_encoded.indices.to_numpy()
        self._text_borders = sizes_to_offsets(word_counts)
        self._ended = pc.binary_join_element_wise(dict_encoded.dictionary, b"", b" ")
        offsets = to_utf8_buffers(self._ended)[1]
        self.firsts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.codes = _prefix_hashes(self._ended, _CODE_DTYPE)
        self._backwards = binary_array(
            len(self.codes) - offsets[::-1], self.codes[::-1].copy()
        )

    @cached_property
    def beginnings(self) -> np.ndarray:
        """Zero-based prefix ids. Identical word prefixes share an id."""
        return pd.factorize(_prefix_hashes(self._ended, np.uint64), size_hint=1)[
            0
        ].astype(np.int32)

    def savings(
        self, rows: np.ndarray, toxic_dict: bytes, nontoxic_dict: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and each text's window offsets."""
        toxic_sizes = _make_compressor(toxic_dict)
        nontoxic_sizes = _make_compressor(nontoxic_dict)
        savings = [np.zeros(0, np.int64)]
        window_counts = []
        for batch in (rows[chunk] for chunk in chunk_slices(self._texts.take(rows))):
            n_words = self._text_borders[batch + 1] - self._text_borders[batch]
            word_ids = self._words[concat_ranges(self._text_borders[batch], n_words)]
            data, word_offsets = to_utf8_buffers(
                self._backwards.take(len(self._backwards) - 1 - word_ids)
            )
            windows, windows_per_text = _sliding_windows(
                data, word_offsets[sizes_to_offsets(n_words)]
            )
            savings.append(nontoxic_sizes(windows) - toxic_sizes(windows))
            window_counts.extend(windows_per_text)
        return np.concatenate(savings), sizes_to_offsets(window_counts)

    def texts_with(self, rows: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word prefix in the given rows."""
        doc_freqs = np.zeros(self.beginnings.max(initial=0) + 1, np.int32)
        for word_ids in map(self._words_of, rows):
            doc_freqs[
                self.beginnings[
                    concat_ranges(self.firsts[word_ids], self.sizes[word_ids])
                ]
            ] += 1
        return doc_freqs

    def without_near_copies(self, labels: np.ndarray) -> np.ndarray:
        """Return one row index per MinHash and label, so near-duplicates do not inflate document frequencies."""
        shingles = (
            ngram_hashes(mix64(self._words_of(row)), 5) for row in range(len(labels))
        )
        min_hashes = (
            hashes.min() if len(hashes) else row for row, hashes in enumerate(shingles)
        )
        return np.array(
            list(
                {key: row for row, key in enumerate(zip(min_hashes, labels))}.values()
            ),
            np.int64,
        )

    def _words_of(self, row: int) -> np.ndarray:
        return self._words[self._text_borders[row] : self._text_borders[row + 1]]


def _prefix_hashes(words: pa.Array, dtype: type) -> np.ndarray:
    """Hash every byte prefix of each word."""
    hashes = [np.zeros(0, dtype)]
    for chunk in chunk_slices(words):
        data, offsets = to_utf8_buffers(words[chunk])
        terms = mix64(concat_ranges(0, np.diff(offsets)) << 8 | data)
        prefix_sums = np.cumsum(terms)
        hashes.append(
            mix64(
                prefix_sums
                - np.repeat((prefix_sums - terms)[offsets[:-1]], np.diff(offsets))
            ).astype(dtype)
        )
    return np.concatenate(hashes)


def _build_dictionaries(
    sample: _PrefixEncodedTexts,
    toxic_freqs: np.ndarray,
    nontoxic_freqs: np.ndarray,
    neg_pos_ratio: float,
    max_bytes: int,
) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries from each prefix's document frequency per class."""
    is_benign = toxic_freqs * neg_pos_ratio < _MIN_RATE_RATIO * nontoxic_freqs
    is_toxic = ~is_benign & (toxic_freqs > 0)
    surprisal = toxic_freqs[is_toxic] * np.log1p(neg_pos_ratio) - nontoxic_freqs[
        is_toxic
    ] * np.log1p(toxic_freqs[is_toxic])
    is_toxic[is_toxic] = surprisal >= _MIN_SURPRISAL

    toxic_words = Counter()
    benign_prefixes = Counter()
    for word_id in np.flatnonzero(
        np.logical_or.reduceat(is_toxic[sample.beginnings], sample.firsts)
    ):
        indices = sample.firsts[word_id] + np.arange(sample.sizes[word_id])[::-1]
        codes = sample.codes[indices]
        prefix_ids = sample.beginnings[indices]
        if toxic_freqs[prefix_ids[0]]:
            toxic_words[codes.tobytes()] = toxic_freqs[prefix_ids[0]]
            for start in np.flatnonzero(is_benign[prefix_ids])[:1]:
                benign_prefixes[codes[start:].tobytes()] = nontoxic_freqs[
                    prefix_ids[start]
                ]
    return _train_dictionary(toxic_words, max_bytes), _train_dictionary(
        benign_prefixes, max_bytes
    )


def _train_dictionary(word_counts: Counter[bytes], max_bytes: int) -> bytes:
    """Return the joined words if they fit in `max_bytes`, otherwise train a Zstandard dictionary on them."""
    if len(content := _WORD_SEPARATOR.join(word_counts)) <= max_bytes:
        return content
    samples = [word + _WORD_SEPARATOR for word in word_counts.elements()]
    return zstandard.train_dictionary(
        max_bytes, samples, k=64, d=8, split_point=1.0
    ).as_bytes()


def _sliding_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return overlapping windows covering each text, and the window count per text (at least one)."""
    counts = np.diff(offsets) // _WINDOW_STEP + 1
    starts = np.repeat(offsets[:-1], counts) + _WINDOW_STEP * concat_ranges(0, counts)
    lengths = np.minimum(np.repeat(offsets[1:], counts) - starts, _WINDOW_BYTES)
    return (
        sort_keys(slice_strings(data, starts, lengths, _PADDED_BYTES)).tolist(),
        counts,
    )


def _make_compressor(dict_content: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that computes each window's compressed size using the given dictionary."""
    # With a target length, the fast strategy leaves literals uncompressed, so only matches reduce the size.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MATCH_BYTES,
        hash_log=17,
    )
    # The match table is sized from the dictionary, so pad the dictionary to reduce hash collisions.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(2**15) + dict_content + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda windows: np.fromiter(
        map(len, map(compress, windows)), np.int64, len(windows)
    )


def _compression_features(
    savings: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """Return each text's log-scaled hit count, maximum savings and window count, plus an intercept.

    A hit is a window that saves at least `threshold` bytes.
    """
    hits = np.diff(sizes_to_offsets(savings >= threshold)[offsets])
    max_savings = np.maximum.reduceat(np.maximum(savings, 0), offsets[:-1])
    return np.column_stack(
        [
            np.log1p(hits),
            np.log1p(max_savings),
            np.log(np.diff(offsets)),
            np.ones(len(hits)),
        ]
    )
