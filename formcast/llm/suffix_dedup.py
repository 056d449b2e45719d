"""Exact substring deduplication using a distributed, LCP-aware merge sort of suffixes.

1. Tasks sort runs of the suffixes that start at anchors (see `anchors`). Every `min_bytes` window
   contains an anchor, so this sparse suffix array finds the same matches as a full one. A suffix is
   truncated at the end of its last window and carries left context back to the start of its first.
2. Each run is hash-partitioned by the suffixes' leading bytes, front-coded and shuffled. With more
   shards than `fan_out`, this takes several shuffle rounds to avoid creating tiny partitions.
3. Each receiving task merges its runs with loser trees (see `string_runs`), which also yield the
   longest common prefix (LCP) of adjacent suffixes. Extending these matches into the left context
   identifies exactly which windows are equal.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from formcast.llm.anchors import anchor_windows, find_hot_seeds, seed_contexts
from formcast.llm.arrays import (
    sizes_to_offsets,
    read_uint64_windows,
    min_per_run,
    mix64,
    run_start_mask,
)
from formcast.llm.shards import apply_per_shard, shard_count, materialize
from formcast.llm.spans import remove_spans
from formcast.llm.string_runs import (
    slice_strings,
    front_encode,
    front_decode,
    merge_runs,
    common_prefix_lengths,
    sort_keys,
)
from formcast.llm.text import chunk_slices, select_id_and_text, to_utf8_buffers

_RUN_SCHEMA = "shard long, facts binary, tails binary, before binary, settled binary"
_SPAN_SCHEMA = "doc_id long, start int, end int"
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
_SUFFIX_METADATA_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("length", "<i2"),
        ("back", "<i2"),
        ("shared", "<i2"),
        ("alone", "?"),
    ]
)
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SuffixSortConfig:
    """Tuning parameters for the suffix sort. None of them affect the result.

    Suffixes are partitioned by their first `seed_bytes` bytes. A task holds about `run_suffixes`
    suffixes at once and splits each run across at most `fan_out` shards.
    """

    seed_bytes: int = 16
    run_suffixes: int = 400_000
    fan_out: int = 256


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, layout: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove every `min_bytes` window that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `n_removed`, the merged `removed` spans and the `kept` bytes, which
    may start or end mid-character. Repeats within a single document are preserved. Null text is
    treated as empty, and rows with a null id are dropped. Rows that share an id count as one
    document: each is returned with their combined spans removed. Empty input gives empty output.
    """
    docs = select_id_and_text(docs)
    spans = materialize(find_duplicate_spans(docs, min_bytes, layout))
    return remove_spans(docs, spans, bytes, b"".join).withColumnRenamed(
        "size", "n_bytes"
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int, layout: SuffixSortConfig
) -> DataFrame:
    """Return possibly overlapping byte spans covering all windows that occur in earlier documents."""
    sampler = _SuffixSampler(min_bytes, min(layout.seed_bytes, min_bytes))
    n_shards = shard_count(
        docs, octet_length("text") / sampler.spacing, layout.run_suffixes
    )
    n_rounds = max(math.ceil(math.log(n_shards, layout.fan_out)), 1)
    fan_out = math.ceil(n_shards ** (1 / n_rounds))
    partitioners = [
        _SuffixPartitioner(sampler, fan_out**n_rounds, fan_out**remaining)
        for remaining in reversed(range(n_rounds))
    ]
    hot_seeds = find_hot_seeds(docs, sampler.contexts, layout.run_suffixes // 2)
    hot_seeds = docs.sparkSession.sparkContext.broadcast(hot_seeds)

    encoded_runs = docs.mapInArrow(
        partial(partitioners[0].sort_and_deal, hot_seeds, layout.run_suffixes),
        _RUN_SCHEMA,
    )
    for partitioner in partitioners[1:]:
        encoded_runs = apply_per_shard(
            encoded_runs, partial(_merge_and_repartition, partitioner), _RUN_SCHEMA
        )
    return apply_per_shard(
        encoded_runs, partial(_merge_and_match, sampler), _SPAN_SCHEMA
    )


class _Suffixes(NamedTuple):
    """A batch of suffixes: metadata, `length` bytes of text, and `back` bytes of reversed left context."""

    facts: np.ndarray
    text: np.ndarray
    before: np.ndarray

    def take(self, indices: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(field.take(indices, axis=0) for field in self))


@dataclass(frozen=True)
class _SuffixSampler:
    """Selects a sparse set of suffixes that covers every window of a text."""

    window: int
    seed_bytes: int

    @property
    def offsets(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.window - self.seed_bytes + 1

    @property
    def spacing(self) -> float:
        """The mean distance between anchors."""
        return (self.offsets + 1) / 2

    def contexts(self, texts: pa.Array) -> np.ndarray:
        context_batches = [np.zeros((0, 2), np.uint64)]
        for _, data, local_offsets in self._slices(*to_utf8_buffers(texts)):
            context_batches.append(
                seed_contexts(
                    self._seeds(data), local_offsets, self.window, self.seed_bytes
                )
            )
        return np.concatenate(context_batches)

    def suffixes(
        self, chunk: pa.RecordBatch, hot_seeds: np.ndarray
    ) -> Iterator[_Suffixes]:
        buffer, text_offsets = to_utf8_buffers(chunk["text"])
        for slice_start, data, local_offsets in self._slices(buffer, text_offsets):
            groups = anchor_windows(
                self._seeds(data),
                local_offsets,
                self.window,
                self.seed_bytes,
                hot_seeds,
            )
            row_indices = (
                np.searchsorted(local_offsets, groups.anchor, side="right") - 1
            )
            metadata = np.zeros(len(row_indices), _SUFFIX_METADATA_DTYPE)
            metadata["doc_id"] = chunk["doc_id"].to_numpy()[row_indices]
            metadata["place"] = groups.anchor + slice_start - text_offsets[row_indices]
            metadata["length"] = groups.last + self.window - groups.anchor
            metadata["back"] = groups.anchor - groups.first
            metadata["alone"] = groups.alone
            text = slice_strings(
                data, groups.anchor, metadata["length"], self.window + 1
            )
            left_context = slice_strings(
                data[::-1], len(data) - groups.anchor, metadata["back"], self.offsets
            )
            yield _Suffixes(metadata, text, left_context)

    def _slices(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield slices of bounded size that overlap so each window is contained in exactly one."""
        for start in range(0, len(data) - self.window + 1, _SLICE_BYTES):
            segment = data[start : start + _SLICE_BYTES + self.window - 1]
            yield start, segment, np.clip(text_offsets - start, 0, len(segment))

    def _seeds(self, data: np.ndarray) -> np.ndarray:
        uint64_windows = read_uint64_windows(data)
        seeds = np.zeros(len(data) - self.seed_bytes + 1, np.uint64)
        for offset in range(0, self.seed_bytes, 8):
            seeds ^= seeds >> 32
            seeds += uint64_windows[offset : offset + len(seeds)] << 8 * max(
                offset + 8 - self.seed_bytes, 0
            )
            seeds *= np.uint64(0xBF58476D1CE4E5B9)
        return seeds


@dataclass(frozen=True)
class _SuffixPartitioner:
    """One shuffle round, routing each suffix to the block of `spread` shards containing its final shard."""

    sampler: _SuffixSampler
    n_shards: int
    spread: int

    def sort_and_deal(
        self, hot_seeds: Broadcast, run_suffixes: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        suffix_batches = (
            suffixes
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
            for suffixes in self.sampler.suffixes(batch[row_slice], hot_seeds.value)
        )
        while (run := _next_sorted_run(suffix_batches, run_suffixes)) is not None:
            yield self.deal(run, TaskContext.get().partitionId())

    def deal(self, run: _Suffixes, source_partition: int) -> pa.RecordBatch:
        weights = mix64(np.arange(run.text.shape[1]))
        seed_bytes = self.sampler.seed_bytes
        keys = run.text[:, :seed_bytes] @ weights[:seed_bytes]
        keys[run.facts["alone"]] = run.text[run.facts["alone"]] @ weights
        blocks = (mix64(keys) % self.n_shards // self.spread).astype(np.int64)
        order = np.argsort(blocks, kind="stable")
        block_starts = np.flatnonzero(run_start_mask(blocks[order]))
        encoded_runs = [
            _encode(run.take(indices)) for indices in np.split(order, block_starts[1:])
        ]
        shards = (
            blocks[order[block_starts]] * self.spread + source_partition % self.spread
        )
        return pa.RecordBatch.from_pylist(encoded_runs).add_column(
            0, "shard", pa.array(shards)
        )


def _next_sorted_run(
    suffix_batches: Iterator[_Suffixes], size: int
) -> _Suffixes | None:
    """Read about `size` suffixes and return them sorted, or None if the input is exhausted."""
    buffered = []
    for suffixes in suffix_batches:
        buffered.append(suffixes)
        size -= len(suffixes.facts)
        if size <= 0:
            break
    if not any(len(batch.facts) for batch in buffered):
        return None
    run = _Suffixes(*map(np.concatenate, zip(*buffered)))
    buffered.clear()
    return run.take(np.argsort(sort_keys(np.hstack([run.text, run.before]))))


def _encode(run: _Suffixes) -> dict[str, bytes]:
    """Deduplicate, front-code and compress a sorted run of suffixes.

    Among adjacent suffixes with identical text and left context, only those from the earliest
    document are encoded. The rest are known duplicates and are emitted as spans only, so a heavily
    duplicated passage costs one suffix per run.
    """
    metadata = run.facts
    is_group_start = run_start_mask(sort_keys(run.text)) | run_start_mask(
        sort_keys(run.before)
    )
    is_duplicate = metadata["doc_id"] > min_per_run(metadata["doc_id"], is_group_start)
    duplicate_spans = _build_spans(
        metadata[is_duplicate],
        metadata["back"][is_duplicate],
        metadata["length"][is_duplicate],
    )
    metadata, text, left_context = run.take(np.flatnonzero(~is_duplicate))
    metadata["shared"] = common_prefix_lengths(text, metadata["length"])
    return {
        "facts": _pack(metadata),
        "tails": _pack(front_encode(text, metadata["length"], metadata["shared"])),
        "before": _pack(front_encode(left_context, metadata["back"], 0)),
        "settled": _pack(duplicate_spans),
    }


def _merge_encoded_runs(sampler: _SuffixSampler, shares: pa.Table) -> _Suffixes:
    """Decode the front-coded runs in `shares` and merge them into one sorted run."""
    runs = _unpack(shares["facts"], _SUFFIX_METADATA_DTYPE)
    metadata = np.concatenate(runs)
    encoded_text, left_context = (
        np.concatenate(_unpack(shares[name], np.dtype("u1")))
        for name in ("tails", "before")
    )
    text = front_decode(
        encoded_text, metadata["length"], metadata["shared"], sampler.window + 1
    )
    left_context = slice_strings(
        left_context,
        sizes_to_offsets(metadata["back"])[:-1],
        metadata["back"],
        sampler.offsets,
    )
    order, lcp = merge_runs(
        text,
        metadata["length"],
        metadata["shared"],
        sizes_to_offsets([len(run) for run in runs]),
    )
    merged = _Suffixes(metadata, text, left_context).take(order)
    merged.facts["shared"] = lcp
    return merged


def _merge_and_repartition(dealer: _SuffixPartitioner, shares: pa.Table) -> pa.Table:
    repartitioned = dealer.deal(
        _merge_encoded_runs(dealer.sampler, shares), shares["shard"][0].as_py()
    ).to_pydict()
    upstream_spans = np.array_split(
        np.concatenate(_unpack(shares["settled"], _SPAN_DTYPE)),
        len(repartitioned["shard"]),
    )
    new_spans = _unpack(pa.array(repartitioned["settled"]), _SPAN_DTYPE)
    return pa.table(
        repartitioned
        | {
            "settled": [
                _pack(np.concatenate(pair)) for pair in zip(new_spans, upstream_spans)
            ]
        }
    )


def _merge_and_match(sampler: _SuffixSampler, shares: pa.Table) -> pa.Table:
    spans = np.concatenate(
        [
            _find_duplicates_in_run(sampler, _merge_encoded_runs(sampler, shares)),
            *_unpack(shares["settled"], _SPAN_DTYPE),
        ]
    )
    spans = spans[np.argsort(spans["doc_id"])]
    return pa.table({name: spans[name].copy() for name in _SPAN_DTYPE.names})


def _find_duplicates_in_run(sampler: _SuffixSampler, run: _Suffixes) -> np.ndarray:
    """Return, per suffix, the span covering its windows that also occur in an earlier document.

    Windows starting `left_len` bytes before their suffixes are equal if the left contexts match on
    `left_len` bytes and the suffixes match on the rest of the window. Each condition corresponds to
    a contiguous range in its own sort order.
    """
    metadata, _, left_context = run.take(
        np.flatnonzero(
            _max_common_prefix_lengths(run.facts["shared"]) >= sampler.seed_bytes
        )
    )
    right_lcp = metadata["shared"].copy()
    doc_ids = metadata["doc_id"].copy()
    seed_group = np.cumsum(right_lcp < sampler.seed_bytes).astype(">u4")
    left_order = np.argsort(
        sort_keys(np.hstack([seed_group.view(np.uint8).reshape(-1, 4), left_context]))
    )
    left_lcp = common_prefix_lengths(
        left_context[left_order], metadata["back"][left_order]
    )
    left_rank = np.argsort(left_order)
    max_right_lcp = _max_common_prefix_lengths(right_lcp)
    max_left_lcp = _max_common_prefix_lengths(left_lcp)[left_rank]

    left_extent, right_extent = np.zeros((2, len(metadata)), np.int16)
    for left_len in range(sampler.offsets):
        right_len = sampler.window - left_len
        candidates = np.flatnonzero(
            (max_right_lcp >= right_len) & (max_left_lcp >= left_len)
        )
        window_keys = (
            np.cumsum(right_lcp < right_len)[candidates] << 32
            | np.cumsum(left_lcp < left_len)[left_rank[candidates]]
        )
        order = np.argsort(window_keys, kind="stable")
        candidates = candidates[order]
        duplicates = candidates[
            doc_ids[candidates]
            > min_per_run(doc_ids[candidates], run_start_mask(window_keys[order]))
        ]
        left_extent[duplicates], right_extent[duplicates] = left_len, np.maximum(
            right_extent[duplicates], right_len
        )
    is_duplicate = right_extent > 0
    return _build_spans(
        metadata[is_duplicate], left_extent[is_duplicate], right_extent[is_duplicate]
    )


def _max_common_prefix_lengths(lcp: np.ndarray) -> np.ndarray:
    """Return each string's maximum LCP with any other string, given a sorted run's LCP array."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _build_spans(
    metadata: np.ndarray, left_extent: np.ndarray, right_extent: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(metadata), _SPAN_DTYPE)
    spans["doc_id"] = metadata["doc_id"]
    spans["start"], spans["end"] = (
        metadata["place"] - left_extent,
        metadata["place"] + right_extent,
    )
    return spans


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle an array (group bytes by position within each item) and compress it with Zstandard."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
    buffers = (
        np.frombuffer(zstandard.decompress(item), np.uint8)
        for item in packed.to_pylist()
    )
    return [
        buffer.reshape(dtype.itemsize, -1).T.ravel().view(dtype) for buffer in buffers
    ]
