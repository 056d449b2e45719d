"""Held-out accuracy tests for the toxicity and quality classifiers. All text is synthetic."""

import random

import numpy as np
import pytest

from formcast.llm.learning import SampleLimits, labelled_sample
from formcast.llm.quality import fit_quality, with_quality
from formcast.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    with_duplicates_and_null_id,
    random_words,
)

INSULTS = "grobnik snarfle blurgish kadefizu".split()


def insulting(rng, count):
    words = random_words(rng, count)
    for index in rng.sample(range(count), 3 + count // 60):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def junk(rng, count):
    repetitive_text = " ".join(
        word for word in random_words(rng, count // 10) for _ in range(10)
    )
    return rng.choice(
        [
            repetitive_text,
            " | ".join(random_words(rng, count)),
            "!! ".join(random_words(rng, count)).upper(),
        ]
    )


CLASSIFIERS = {
    "toxicity": (fit_toxicity, with_toxicity, prose, insulting),
    "quality": (fit_quality, with_quality, junk, prose),
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifies_held_out_documents(spark, name):
    fit, score, *text_generators = CLASSIFIERS[name]
    rng = random.Random(4)
    rows = [
        (doc_id, text_generators[doc_id % 2](rng, rng.randint(40, 400)))
        for doc_id in range(700)
    ]
    rows += [
        (700, text_generators[0](rng, 60_000)),
        (701, text_generators[1](rng, 60_000)),
    ]
    docs_df = make_documents_df(
        spark, [*with_duplicates_and_null_id(rows), (-1, None), (-2, "")]
    )
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(500)),
            (-1, 0),
            (600, None),
            (None, 1),
            (9999, 1),
        ],
    )

    scored_df = score(docs_df, fit(docs_df, labels_df), "chance")

    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "chance"]
    scored_rows = scored_df.select("doc_id", "chance").collect()
    probabilities = dict(scored_rows)
    assert len(scored_rows) == len(rows) + 5
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert (probabilities[-1], probabilities[None]) == (
        probabilities[-2],
        probabilities[701],
    )
    assert (
        np.mean(
            [(probabilities[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(500, 700)]
        )
        >= 0.98
    )
    assert probabilities[700] < 0.3 and probabilities[701] > 0.7


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_probability_is_half_without_labels(spark, name):
    fit, score, *_ = CLASSIFIERS[name]
    model = fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score(make_documents_df(spark, []), model).count() == 0
    assert [
        row[name]
        for row in score(
            make_documents_df(spark, [(1, None), (2, "some text")]), model
        ).collect()
    ] == [0.5, 0.5]


def test_large_vocabulary_uses_requested_number_of_vectors(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{index}" for index in range(500)))
        for doc_id in range(100)
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [])
    assert fit_quality(docs_df, labels_df).vectors.any(axis=1).sum() > 45_000
    assert fit_quality(docs_df, labels_df, n_words=20_000).vectors.shape == (20_000, 48)


def test_fits_toxicity_when_vocabulary_exceeds_dictionary_size(spark):
    rng = random.Random(6)
    rows = [
        (
            doc_id,
            prose(rng, 50) + doc_id % 2 * " grobnik".join(["", *random_words(rng, 3)]),
        )
        for doc_id in range(400)
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)]),
        dictionary_bytes=1024,
    )
    assert len(model.toxic) <= 1024
    assert all(
        (row.toxicity >= 0.7) == row.doc_id % 2
        for row in with_toxicity(docs_df, model).collect()
    )


def test_labelled_sample_respects_limits(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)]
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(1000)])
    texts, labels = labelled_sample(
        docs_df, labels_df, SampleLimits(rows=30, text_bytes=255)
    )
    assert len(texts) == 25
    assert [int(text) % 2 for text in texts.to_pylist()] == labels.tolist()
