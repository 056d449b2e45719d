"""A text quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random index vector, and its word vector is the sum of the index
vectors of its neighbours throughout the corpus (Sahlgren, 2005). Word vectors are pooled per document
and scored by a two-layer network, with temperature scaling to produce a calibrated probability.

Runs of punctuation count as words. Words are hashed into `n_words` buckets, so the embedding table
has the same size for any corpus. Words that hash to the same bucket share a vector.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from formcast.llm.arrays import list_array, mix64
from formcast.llm.learning import SampleLimits, labelled_sample
from formcast.llm.network import Network, fit_network
from formcast.llm.shards import materialize
from formcast.llm.text import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    chunk_slices,
    score_texts,
    sanitized_text,
    window_starts,
)

_PUNCTUATION = bytes(
    is_non_space and not is_alnum
    for is_non_space, is_alnum in zip(NOT_SPACE, ALPHANUMERIC)
)
_VOCAB_BUCKETS = 2**18
_WORDS_PER_BATCH = 2**14
_REPETITION_LAGS = (1, 2)
_REPETITION_COSINE_THRESHOLD = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores the pooled document features."""

    vectors: np.ndarray
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    n_words: int = _VOCAB_BUCKETS,
) -> QualityModel:
    """Fit word vectors on all documents, and train the network on a sample of those with a `label`.

    Label 1 means high quality. With no labels, every score is 0.5. A larger `n_words` reduces hash
    collisions, at a cost of 192 bytes per bucket in the model and about twice that in each training task.
    """
    vectors = fit_word_vectors(docs, n_words)
    texts, targets = labelled_sample(docs, labels, bound)
    features = [
        pool_features(vectors, texts[rows])
        for rows in chunk_slices(texts) or [slice(0)]
    ]
    return QualityModel(vectors, fit_network(np.vstack(features), targets))


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "quality"
) -> DataFrame:
    """Add or replace `column` with the probability that each row's full text is high quality.

    Null text is scored as empty text, whose features are all zero. Ids are ignored, so rows with null
    or duplicate ids are preserved. Empty input gives an empty result.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network
    return docs.withColumn(
        column, score_texts(lambda texts: network(pool_features(vectors.value, texts)))
    )


def fit_word_vectors(
    docs: DataFrame, n_words: int = _VOCAB_BUCKETS, dimensions: int = 48
) -> np.ndarray:
    """Fit a unit vector for each word bucket from its immediate left and right neighbours in the corpus."""
    partial_sums = docs.select(sanitized_text()).mapInArrow(
        partial(_sum_context_vectors, n_words, dimensions),
        "word long, context array<long>",
    )
    context_sum = array(*[F.sum(col("context")[axis]) for axis in range(dimensions)])
    totals = materialize(partial_sums.groupBy("word").agg(context_sum.alias("context")))
    vectors = np.zeros((n_words, dimensions), np.float32)
    common_component = np.zeros(dimensions)
    # Collect in batches to avoid holding two copies of the table on the driver.
    batch_starts = range(0, n_words, _WORDS_PER_BATCH)
    for start in batch_starts:
        batch = totals.filter(
            col("word").between(start, start + _WORDS_PER_BATCH - 1)
        ).toArrow()
        contexts = (
            batch["context"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        vectors[batch["word"].to_numpy()] = contexts
        common_component += contexts.sum(axis=0)
    # Every word co-occurs with the most frequent words, so project out that uninformative component.
    common_component = _l2_normalize(common_component)
    for chunk in np.split(vectors, batch_starts[1:]):
        chunk[:] = _l2_normalize(
            chunk - np.outer(chunk @ common_component, common_component)
        )
    return vectors


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean word vector, the norm of that mean, repetition rates and log word count.

    A word counts as a repetition if its vector nearly matches the one at a lag of one or two words.
    """
    word_ids, offsets = _hash_words(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    repetitions = np.zeros((len(texts), len(_REPETITION_LAGS)))
    for row, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            batch_vectors = vectors.take(
                word_ids[
                    start : min(
                        start + _WORDS_PER_BATCH + max(_REPETITION_LAGS), text_end
                    )
                ],
                axis=0,
            )
            sums[row] += batch_vectors[:_WORDS_PER_BATCH].sum(axis=0)
            for column, lag in enumerate(_REPETITION_LAGS):
                cosines = np.einsum(
                    "wd,wd->w", batch_vectors[lag:], batch_vectors[:-lag]
                )[:_WORDS_PER_BATCH]
                repetitions[row, column] += np.count_nonzero(
                    cosines > _REPETITION_COSINE_THRESHOLD
                )
    word_counts = np.maximum(np.diff(offsets), 1)[:, None]
    means = sums / word_counts
    return np.hstack(
        [
            means,
            np.linalg.norm(means, axis=1, keepdims=True),
            repetitions / word_counts,
            np.log(word_counts),
        ]
    )


def _hash_words(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word and punctuation run in order, and the offsets of the texts."""
    words = Words(texts, ALPHANUMERIC)
    punctuation = Words(texts, _PUNCTUATION)
    hashes = np.insert(
        words.hashes(),
        np.searchsorted(words.starts, punctuation.starts),
        punctuation.hashes(),
    )
    return (hashes % n_words).view(np.int64), words.borders + punctuation.borders


def _sum_context_vectors(
    n_words: int, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sums of each word's context vectors for one partition."""
    # An index vector is +1 on one axis and -1 on another. Each word has one for left and one for right context.
    axes = (
        (mix64(np.arange(4 * n_words)) % dimensions)
        .view(np.int64)
        .reshape(2, 2, n_words)
    )
    sums = np.zeros(n_words * dimensions, np.int64)
    for texts in (
        batch["text"][rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        word_ids, offsets = _hash_words(texts, n_words)
        bigram_starts = window_starts(offsets, 2)
        left = word_ids[bigram_starts]
        right = word_ids[bigram_starts + 1]
        for word, neighbour, (positive_axes, negative_axes) in zip(
            (left, right), (right, left), axes
        ):
            np.add.at(sums, word * dimensions + positive_axes[neighbour], 1)
            np.add.at(sums, word * dimensions + negative_axes[neighbour], -1)
    sums = sums.reshape(n_words, dimensions)
    for start in range(0, n_words, _WORDS_PER_BATCH):
        nonzero_ids = start + np.flatnonzero(
            sums[start : start + _WORDS_PER_BATCH].any(axis=1)
        )
        yield pa.record_batch(
            {
                "word": nonzero_ids,
                "context": list_array(
                    np.arange(len(nonzero_ids) + 1) * dimensions,
                    sums[nonzero_ids].ravel(),
                ),
            }
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
