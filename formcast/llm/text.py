"""Utilities for processing documents as chunks of UTF-8 bytes, with vectorized tokenization."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
)

from formcast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    read_uint64_windows,
    mix64,
    concat_ranges,
    run_start_mask,
)

# Intermediate arrays are tens of times larger than the chunk and should roughly fit in the CPU cache.
_CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 128

# Lookup tables marking which byte values belong to words. All non-ASCII bytes do.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and sanitized text, dropping rows with a null id."""
    return docs.select(col(id_col).cast("long").alias(id_col), sanitized_text()).filter(
        isnotnull(id_col)
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to rows chunked by `text` size. It must return a dict of the columns in `schema`."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(batch[row_slice]))
                for row_slice in chunk_slices(batch["text"])
            )

    return docs.mapInArrow(process_partition, schema)


def score_texts(score_func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column of per-row scores, computed by applying `score_func` to chunks of sanitized texts."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(
                        score_func(texts[row_slice])
                        for row_slice in chunk_slices(texts)
                    ),
                ]
            )
        )

    return scores(sanitized_text())


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return row slices of about `chunk_bytes` bytes each. A text is never split across chunks."""
    byte_offsets = sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    )[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes)).tolist()
    return list(map(slice, chunk_starts, [*chunk_starts[1:], len(texts)]))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts in any script for tokenization with `ALPHANUMERIC`.

    Lowercases the text, replaces non-ASCII punctuation with spaces, and makes each Chinese or
    Japanese character a separate token.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\x00-\x7F]", " "
    )
    return pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )


class Words:
    """A chunk of texts tokenized into words, defined as maximal runs of bytes in `alphabet`.

    Words are indexed across the whole chunk: text `i` contains words `borders[i]:borders[i + 1]`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        self._data, text_offsets = to_utf8_buffers(texts)
        self._inside = np.frombuffer(self._data.tobytes().translate(alphabet), bool)
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.sizes = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.borders = np.searchsorted(self.starts, text_offsets)

    def spelled(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return binary_array(sizes_to_offsets(self.sizes), self._data[self._inside])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_windows = read_uint64_windows(self._data)
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(self.sizes, mode="clip")
        )
        long_words = np.flatnonzero(self.sizes > 8)
        block_counts = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = uint64_windows[
            self.starts[word_indices] + byte_offsets
        ] & _LOW_BYTE_MASKS.take(self.sizes[word_indices] - byte_offsets, mode="clip")
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks ^ mix64(byte_offsets)),
            sizes_to_offsets(block_counts)[:-1],
        )
        return hashes ^ self.sizes.view(np.uint64)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map chunk-level word indices to row indices and word positions within each text."""
        row_indices = np.searchsorted(self.borders, word_indices, side="right") - 1
        return row_indices, word_indices - self.borders[row_indices]


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` items that does not cross a boundary in `offsets`."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
