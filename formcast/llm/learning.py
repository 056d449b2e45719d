"""Shared classifier utilities: bounded sampling of labelled texts and logistic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from formcast.llm.arrays import columns_to_numpy
from formcast.llm.shards import materialize
from formcast.llm.text import select_id_and_text


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample."""

    rows: int = 10_000
    text_bytes: int = 2**25


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their labels in random order, deduplicated by (text, label).

    `labels` has `doc_id` and a `label` of 0 or 1; rows with other labels are ignored. Sampling
    depends only on ids, so the result is independent of partitioning.
    """
    docs = select_id_and_text(docs)
    sort_keys = [xxhash64("doc_id"), "label"]
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limits.rows)
    )
    texts = docs.join(broadcast(sampled_labels), "doc_id").filter(
        octet_length("text") <= limits.text_bytes
    )
    texts = materialize(
        texts.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    ).orderBy(*sort_keys)
    (sizes,) = columns_to_numpy(
        texts.select(octet_length("text").alias("size")).toArrow(), "size"
    )
    sample = texts.limit(int((np.cumsum(sizes) <= limits.text_bytes).sum())).toArrow()
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels, -logits, logits)).sum())


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 0.3
) -> np.ndarray:
    """Fit logistic regression weights, L2-regularized towards `prior`, by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            log_loss(features @ weights, labels)
            + ridge * ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge * (weights - prior)
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights
