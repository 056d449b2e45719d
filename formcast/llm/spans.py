"""Utilities for merging spans and removing them from documents."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from formcast.llm.arrays import sizes_to_offsets, list_array
from formcast.llm.text import map_texts

_SPAN_REMOVAL_SCHEMA = "doc_id long, size long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    tokenize: Callable[[bytes], Sequence],
    join_segments: Callable[[list[Sequence]], bytes],
) -> DataFrame:
    """Tokenize each text and remove the given token spans, which may overlap.

    `spans` has `doc_id`, `start` and an exclusive `end`. The result has each document's `size` and
    `n_removed` in tokens, the merged and sorted `removed` spans, and `kept`, the remaining
    segments combined by `join_segments`.
    """

    def remove_from_chunk(chunk: pa.RecordBatch) -> dict:
        tokenized = [
            tokenize(text) for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        sizes = np.array([len(tokens) for tokens in tokenized], np.int64)
        row_indices, starts, ends = _clip_and_merge_spans(chunk["spans"], sizes)
        span_offsets = np.searchsorted(row_indices, np.arange(len(tokenized) + 1))
        cleaned_texts = [
            join_segments(
                [tokens[a:b] for a, b in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])]
            )
            for tokens, lo, hi in zip(tokenized, span_offsets, span_offsets[1:])
        ]
        return {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "removed": list_array(
                span_offsets,
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }

    # A document has no more spans than tokens, so the collected list is bounded by document length.
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return map_texts(
        docs.join(spans_by_doc, "doc_id", "left"),
        remove_from_chunk,
        _SPAN_REMOVAL_SCHEMA,
    )


def _clip_and_merge_spans(
    spans: pa.ListArray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip spans to their document's size and merge them, returning row indices, starts and ends."""
    row_indices = np.repeat(
        np.arange(len(sizes)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(field.to_numpy(), sizes[row_indices])
        for field in spans.flatten().flatten()
    )
    is_nonempty = starts < ends
    return merge_overlaps(
        row_indices[is_nonempty], starts[is_nonempty], ends[is_nonempty]
    )


def merge_overlaps(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and sort them by row and start."""
    starts = np.sort(row_indices << 32 | starts)
    ends = np.sort(row_indices << 32 | ends)
    is_new_span = np.ones(len(row_indices), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    row_indices = starts[is_new_span] >> 32
    return (
        row_indices,
        starts[is_new_span] - (row_indices << 32),
        ends[np.roll(is_new_span, -1)] - (row_indices << 32),
    )
