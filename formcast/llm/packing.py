"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed and projected to a few dimensions. Documents are
range-partitioned and sorted by the Hilbert key of that projection, concatenated, and split at
sequence boundaries. Only keys and lengths are sorted; the tokens are shuffled once.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from formcast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    mix64,
    columns_to_numpy,
    concat_ranges,
)
from formcast.llm.hilbert import hilbert_keys
from formcast.llm.shards import setting, materialize
from formcast.llm.text import chunk_slices, select_id_and_text, to_utf8_buffers
from formcast.llm.tokens import TokenEncoder

_HASHED_FEATURES = 256
_KEY_BITS = 60
# Use large chunks because they contain a higher proportion of repeated words.
_CHUNK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents, append the EOS token `end_id` to each, and split them into sequence segments.

    A segment holds `length` of its document's `doc_tokens` tokens, beginning at `start`, and is placed
    at `offset` in sequence `sequence_id`. Its `ids` are little-endian 32-bit integers. All sequences
    are full except for the remainder, which is split into power-of-two lengths to avoid padding.

    Null or empty text yields only the EOS token. Ties on `curve_key` are broken by id. Rows with a null
    id are dropped, duplicate rows are each packed, and empty input gives an empty result.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    id_type = np.min_scalar_type(max(end_id, *tokenizer.get_vocab().values()))
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    encoded = select_id_and_text(docs).mapInArrow(
        partial(_encode_batches, definition, end_id, id_type, dimensions),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    # Use smaller Arrow batches than usual, since each task also holds a tokenizer and its words in memory.
    with setting(docs.sparkSession, _BATCH_BYTES_SETTING, str(4 * _CHUNK_BYTES)):
        encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    token_offsets, total = _compute_token_offsets(encoded.drop("ids"))
    return encoded.join(token_offsets, "row").mapInArrow(
        partial(_split_into_segments, id_type, sequence_length, total), _SEGMENT_SCHEMA
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its segments' `doc_ids` and `offsets`."""
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = [
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select("sequence_id", *columns)
    )


def document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts."""
    doc_lengths = np.diff(offsets)
    features = (mix64(np.arange(ids.max(initial=0) + 1)) % _HASHED_FEATURES).view(
        np.int64
    )[ids]
    features += np.repeat(np.arange(len(doc_lengths)) * _HASHED_FEATURES, doc_lengths)
    counts = np.bincount(
        features, minlength=len(doc_lengths) * _HASHED_FEATURES
    ).reshape(len(doc_lengths), -1)
    unit_vectors = np.sqrt(counts / np.maximum(doc_lengths, 1)[:, None])
    # Zero-mean projection axes cancel the uniform component shared by all long documents.
    projection = np.random.RandomState(0).standard_normal(
        (_HASHED_FEATURES, dimensions)
    )
    points = np.einsum("df,fa->da", unit_vectors, projection - projection.mean(axis=0))
    bits = min(_KEY_BITS // dimensions, 30)
    return hilbert_keys((np.tanh(points) + 1) / 2 * (2**bits - 1), bits)


def _encode_batches(
    definition: Broadcast,
    end_id: int,
    id_type: np.dtype,
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so a tokenizer thread per machine core would only waste memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = TokenEncoder(definition.value)
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        ids, offsets = encode(chunk["text"])
        ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": document_hilbert_keys(ids, offsets, dimensions),
                "doc_tokens": np.diff(offsets) + 1,
                "ids": binary_array(offsets + np.arange(len(offsets)), ids_with_eos),
            }
        )


def _compute_token_offsets(doc_lengths: DataFrame) -> tuple[DataFrame, int]:
    """Return the global token offset (`place`) of each `row`, and the total token count.

    Prefix sums are computed within each range partition, and only one total per partition is collected.
    The sort key includes the ids, so duplicates of one document can spread across many partitions.
    """
    sort_keys = ["curve_key", "doc_id", "row"]
    partitioned = materialize(
        doc_lengths.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = (
        partitioned.groupBy("range")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("range")
    )
    partition_offsets = sizes_to_offsets(totals["tokens"].to_numpy())
    offsets_df = doc_lengths.sparkSession.createDataFrame(
        pa.table({"range": totals["range"], "before": partition_offsets[:-1]})
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    global_offset = col("before") + running_total - col("doc_tokens")
    return partitioned.join(broadcast(offsets_df), "range").select(
        "row", global_offset.alias("place")
    ), int(partition_offsets[-1])


def _split_into_segments(
    id_type: np.dtype, size: int, total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_full, remainder = divmod(total, size)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_starts = n_full * size + sizes_to_offsets(tail_lengths)

    def get_sequence_id(offset: np.ndarray) -> np.ndarray:
        return offset // size + np.searchsorted(tail_starts[1:], offset, side="right")

    def get_sequence_start(sequence_id: np.ndarray) -> np.ndarray:
        return np.where(
            sequence_id < n_full,
            sequence_id * size,
            tail_starts.take(sequence_id - n_full, mode="clip"),
        )

    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["ids"], _CHUNK_BYTES)
    ):
        doc_offsets, doc_lengths = columns_to_numpy(chunk, "place", "doc_tokens")
        n_segments = (
            get_sequence_id(doc_offsets + doc_lengths - 1)
            - get_sequence_id(doc_offsets)
            + 1
        )
        rows, sequence_ids = np.repeat(
            np.arange(len(chunk)), n_segments
        ), concat_ranges(get_sequence_id(doc_offsets), n_segments)
        starts = np.maximum(get_sequence_start(sequence_ids), doc_offsets[rows])
        ends = np.minimum(
            get_sequence_start(sequence_ids + 1), (doc_offsets + doc_lengths)[rows]
        )
        ids = to_utf8_buffers(chunk["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts - doc_offsets[rows],
                "length": ends - starts,
                "doc_tokens": doc_lengths[rows],
                "sequence_id": sequence_ids,
                "offset": starts - get_sequence_start(sequence_ids),
                "curve_key": chunk["curve_key"].take(rows),
                "ids": binary_array(sizes_to_offsets(ends - starts), ids),
            }
        )
