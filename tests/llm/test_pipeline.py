"""Test the chained pipeline stages and the queries on a shared synthetic dataset."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from formcast.llm import queries
from formcast.llm.__main__ import main
from formcast.llm.shards import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, apply_random_edits, prose
from tests.llm.test_classifiers import insulting

RNG = random.Random(8)
ITEM, ORIGINAL = prose(RNG, 40), prose(RNG, 3000)
CLEAN_DOCS = {doc_id: prose(RNG, RNG.randint(60, 300)) for doc_id in range(120)}
TOXIC_DOCS = {
    doc_id: insulting(RNG, RNG.randint(60, 300)) for doc_id in range(120, 180)
}
DUPLICATE_DOCS = {
    200: ORIGINAL,
    201: ORIGINAL.replace("a ", "A\n"),
    202: apply_random_edits(RNG, ORIGINAL, 1),
    203: None,
    204: "",
}
CONTAMINATED_DOCS = {
    300: f"{prose(RNG, 90)} {ITEM}",
    301: f"{apply_random_edits(RNG, ITEM, 4)} {prose(RNG, 90)}",
}
PII_DOCS = {
    400: f"{prose(RNG, 60)} write to Anna Lindqvist, anna@mail.example. Under the MIT License."
}
TEXTS = (
    CLEAN_DOCS
    | TOXIC_DOCS
    | DUPLICATE_DOCS
    | CONTAMINATED_DOCS
    | PII_DOCS
    | {500: prose(RNG, 100_000)}
)
ROWS = [*TEXTS.items(), (0, CLEAN_DOCS[0]), (None, "no id")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    doc_ids, texts = zip(*ROWS)
    labelled_ids = [doc_id for doc_id in CLEAN_DOCS | TOXIC_DOCS if doc_id % 4]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "n_chars": [len(text or "") for text in texts],
        }
        | {name: pa.nulls(len(doc_ids), pa.string()) for name in CONFLICTING_COLUMNS},
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
            "quality": pa.nulls(len(labelled_ids), pa.int32()),
        },
        "benchmark": {"item_id": [7], "text": [ITEM]},
        "embeddings": {
            "vec_id": [0, 1, 50],
            "embedding": [[1.0, 0.0], [3.0, 4.0], [0.0, 2.0]],
        },
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir):
    docs_df = source_df = queries.read_corpus_table(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        dropped_ids.append(
            {
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
        assert docs_df.schema == source_df.schema
    assert dropped_ids == [
        set(TOXIC_DOCS),
        {0, None, 201, 202, 204},
        set(CONTAMINATED_DOCS),
        set(),
    ]

    (redacted_row,) = [
        row for row in docs_df.collect() if row.text != TEXTS[row.doc_id]
    ]
    assert (redacted_row.doc_id, redacted_row.n_chars) == (400, len(redacted_row.text))
    assert "Lindqvist" not in redacted_row.text and "anna@" not in redacted_row.text
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs_df.collect()
    }


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
EXPECTED_SAMPLE_ROWS = {
    "benchmark_leaks": (300, True, 1.0, 1, 7, 90, 130),
    "license_labels": (400, 71, 1, 67, 67, "mit", "mit", 1.0),
    "surrogate_texts": (203, None, 0, ""),
    "quality_scores": (203, zlib.crc32(b"203") % 5 == 0, 0.5, 1),
    "toxicity_scores": (120, zlib.crc32(b"120") % 3 == 1, pytest.approx(1, abs=0.1), 1),
    "suffix_dedup": (203, 0, 0, 0, EMPTY_SHA256),
    "phrase_dedup": (203, 0, 0, EMPTY_SHA256),
    "simhash_groups": (204, "0" * 16, 203),
    "packed_pieces": (203, 0, 1, zlib.crc32(bytes([2, 0, 0, 0])), 1),
}


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_ROWS)
def test_query_returns_expected_row_for_known_document(spark, data_dir, name):
    expected = EXPECTED_SAMPLE_ROWS[name]
    (row,) = (
        queries.QUERIES[name](spark, data_dir)
        .filter(f"doc_id = {expected[0]}")
        .collect()
    )
    assert row[: len(expected)] == expected


def test_cli_writes_query_result_to_parquet(spark, data_dir, tmp_path):
    main(["nearest_vectors", "--data", data_dir, "--to", str(tmp_path / "result")])
    actual = sorted(spark.read.parquet(str(tmp_path / "result")).collect())
    assert actual == [(0, 1, 1, 0.6), (0, 2, 50, 0.0), (50, 1, 1, 0.8), (50, 2, 0, 0.0)]
