"""Queries that run each corpus operator with default settings on the full tables in a data directory.

The directory contains `documents`, `labels`, `benchmark` and `embeddings`, each as `NAME.parquet`.
Where an operator returns deduplicated text or token ids, the query reports their digests.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    crc32,
    greatest,
    isnotnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from formcast.llm.decontamination import find_benchmark_matches
from formcast.llm.licenses import scan_licenses
from formcast.llm.neighbours import nearest_neighbours
from formcast.llm.packing import pack_documents
from formcast.llm.phrase_dedup import remove_repeated_passages
from formcast.llm.quality import fit_quality, with_quality
from formcast.llm.simhash import find_near_duplicate_groups
from formcast.llm.suffix_dedup import remove_repeated_bytes
from formcast.llm.surrogates import with_surrogates
from formcast.llm.toxicity import fit_toxicity, with_toxicity
from formcast.sources.tables import table_path

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 50
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SURROGATE_KEY_SETTING = "spark.formcast.surrogateSecret"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read one label column in the (`doc_id`, `label`) schema that the classifiers expect."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret, falling back to a publicly known key suitable only for testing."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so anyone can test a guess against the surrogates.",
        SURROGATE_KEY_SETTING,
    )
    return "public trial key"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and the best match's span."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = F.min(struct(-col("score"), "item_id", "score", "start", "end")).alias(
        "best"
    )
    leaks = matches.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("best.score", lit(0.0)).alias("score"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            col("best.start").alias("start_word"),
            col("best.end").alias("end_word"),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by exact phrase (base) and by template. `score` is the best match score."""

    def join_distinct(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    n_base = size("phrases").cast("long")
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        join_distinct(col("phrases.label")).alias("base_labels"),
        join_distinct(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), (n_base > 0).cast("double")).alias(
            "score"
        ),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report the replacement count and kinds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").filter(~held_out))
    return _threshold_predictions(
        with_quality(docs, model, "score"), held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _threshold_predictions(
        with_toxicity(docs, model, "score"), held_out, TOXICITY_THRESHOLD
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and report per-document statistics."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents, and report per-document statistics."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, and return the position of each document segment."""
    segments = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(), EOS_TOKEN_ID
    )
    digest = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_leaks,
        nearest_vectors,
        license_labels,
        surrogate_texts,
        quality_scores,
        toxicity_scores,
        suffix_dedup,
        phrase_dedup,
        simhash_groups,
        packed_pieces,
    )
}


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _threshold_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
