"""Test the exact deduplication queries against reference SQL that enumerates every sliding window."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.llm import queries, statements

# Synthetic edge cases appended to the sample documents.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "語" * 40,
    "言" + "語" * 30,
    "ab " * 60,
    "ab\x0b" * 50,
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.suffix_dedup, statements.BYTE_DEDUP_SQL),
        (queries.phrase_dedup, statements.PASSAGE_DEDUP_SQL),
    ],
    ids=["bytes", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, statement):
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    edge_cases = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS},
        sample.schema,
    )
    documents = pa.concat_tables([sample, edge_cases])
    pq.write_table(documents, tmp_path / "documents.parquet")

    actual_df = query(spark, str(tmp_path))
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(statement)
        columns = expected.columns
        rows = sorted(expected.fetchall())
    assert (actual_df.columns, sorted(actual_df.collect())) == (columns, rows)
    assert any(row[columns.index("n_removed")] for row in rows)
