"""Pipeline that turns raw documents into packed training sequences.

The toxicity filter runs first so that deduplication never keeps a toxic document as a group's
representative. PII replacement runs after the filters that compare texts, and packing runs last
because it converts documents to token ids.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull, size, when

from formcast.llm.decontamination import find_benchmark_matches
from formcast.llm.packing import pack_documents
from formcast.llm.queries import (
    EOS_TOKEN_ID,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    read_labels,
    get_surrogate_key,
    tokenizer_path,
)
from formcast.llm.shards import materialize
from formcast.llm.simhash import find_near_duplicate_groups, deduplicate_by_group
from formcast.llm.surrogates import with_surrogates
from formcast.llm.toxicity import fit_toxicity, with_toxicity
from formcast.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null text counts as empty."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "toxic"),
    )
    score_col = _unused_column_name(docs)
    return (
        with_toxicity(docs, model, score_col)
        .filter(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, breaking ties by the smallest text.

    Null texts and texts with no words form a single group. Rows with a null id are dropped.
    """
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=4, radius=4)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir` or have a null id. Null texts are kept."""
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = materialize(matches.select("doc_id").distinct())
    return (
        docs.filter(isnotnull("doc_id"))
        .join(contaminated_ids, "doc_id", "left_anti")
        .to(docs.schema)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for rows whose text changed."""
    report_col = _unused_column_name(docs)
    pseudonymized = with_surrogates(docs, get_surrogate_key(spark), report_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        pseudonymized = pseudonymized.withColumn(
            "n_chars", when(size(report_col) > 0, length).otherwise(col("n_chars"))
        )
    return pseudonymized.drop(report_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into segments of 4096-token sequences. Null text yields only EOS."""
    segments = pack_documents(docs, tokenizer_path(), EOS_TOKEN_ID)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * (max(map(len, docs.columns)) + 1)


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(get_session(), data_folder).write.parquet(output_folder)
