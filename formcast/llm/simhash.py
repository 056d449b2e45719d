"""Near-duplicate document detection using SimHash and sharded BK-trees.

Fingerprints are deduplicated first, then bucketed under several bit masks, chosen so that any two
within the Hamming radius match on at least one mask (Manku, Jain and Das Sarma, WWW 2007). Each
bucket is indexed by one tree, or several if it is large, and each shard of trees is replicated to
every task that queries it. A query therefore searches only trees that could contain a match.
"""

import math
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from formcast.llm.arrays import list_array, columns_to_numpy
from formcast.llm.bk_trees import BKForest, build_trees
from formcast.llm.components import connected_components, union_components
from formcast.llm.shards import (
    apply_per_shard,
    cogroup_with_salting,
    shard_count,
    materialize,
)
from formcast.llm.text import select_id_and_text, map_texts

_BITS = 64
_HASH_SEED = 42
# Largest batch whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 2**16 - 1
_NODES_PER_SHARD = 200_000
_FOREST_SCHEMA = "shard long, tree array<long>, fingerprint array<long>, parent array<long>, node array<long>"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 4096
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance `radius`. Null texts
    and texts with no words get fingerprint 0 and are matched normally. Rows with a null id are
    dropped, duplicate rows are preserved, and empty input gives empty output. `tree_size` limits
    the size of each BK-tree and does not affect the result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        materialize(build_hamming_edges(nodes, radius, tree_size))
    )
    component_id = coalesce("leader", "node").alias("component_id")
    component_lookup = materialize(
        nodes.join(components, "node", "left").select("fingerprint", component_id)
    )
    return fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties on id are broken by text (ascending, nulls first), then by the entire row. Rows with a null
    id are dropped. Only near-duplicate or repeated ids take part in the joins, so the other texts
    are not shuffled as long as there are few such ids.
    """
    id_flags = groups.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("repeats"),
        (F.min("component_id") < col("doc_id")).alias("loses"),
    )
    flagged_ids = materialize(id_flags.filter("repeats OR loses"))
    unique_docs = docs.filter(isnotnull("doc_id")).join(
        flagged_ids, "doc_id", "left_anti"
    )
    tied_docs = docs.join(
        materialize(flagged_ids.filter("NOT loses")), "doc_id", "left_semi"
    ).to(docs.schema)
    min_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = (
        tied_docs.select("doc_id", struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(min_row)
    )
    return unique_docs.to(docs.schema).union(deduplicated.select("row.*"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's `doc_id` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is lowercased
    (A-Z only) and split on ASCII whitespace. A text shorter than `shingle_words` is one shingle.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        fingerprints = b"".join(
            _compute_simhash(text.lower().split(), shingle_words) for text in texts
        )
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": np.frombuffer(fingerprints, np.int64),
        }

    return map_texts(
        select_id_and_text(docs), fingerprint_chunk, "doc_id long, fingerprint long"
    )


def build_hamming_edges(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Build edges from `node` to a smaller `leader` that connect all fingerprints within `radius`.

    `nodes` has one `node` per distinct `fingerprint`. Each task emits a spanning forest of its
    matches, so the edge count grows linearly with the size of a near-duplicate cluster.
    """
    masks = _blocking_masks(nodes.count(), radius, tree_size)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = nodes.withColumn("bucket", explode(array(*buckets)))
    part_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / tree_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
    bucketed = bucketed.join(
        materialize(part_counts.filter(col("parts") > 1)), "bucket", "left"
    ).withColumn("part", part)
    n_shards = shard_count(nodes, lit(len(masks)), _NODES_PER_SHARD)

    def assign_shards(df: DataFrame) -> DataFrame:
        tree_id = xxhash64("bucket", "part")
        return df.select(
            pmod(tree_id, n_shards).alias("shard"),
            tree_id.alias("tree"),
            "fingerprint",
            "node",
        )

    def search(forest: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_spanning_edges(forest, queries, radius)

    forests = apply_per_shard(
        assign_shards(bucketed), _build_shard_forest, _FOREST_SCHEMA
    )
    # Hamming distance is symmetric, so a query can skip the later parts of its bucket.
    queries = assign_shards(
        bucketed.withColumn("part", explode(sequence(lit(0), "part")))
    )
    return cogroup_with_salting(
        forests, queries, lit(1), 2 * _NODES_PER_SHARD
    ).applyInArrow(search, "node long, leader long")


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _blocking_masks(n_fingerprints: int, radius: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match on at least one.

    With the bits split into `radius + k` blocks, at least `k` blocks must match. Uses the smallest
    `k` for which a bucket of unrelated fingerprints fills only a small fraction of a tree.
    """
    needed_bits = math.log2(max(8 * n_fingerprints / tree_size, 1))
    blocks_per_mask = next(
        k for k in count(1) if _BITS * k / (radius + k) >= needed_bits
    )
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, radius + blocks_per_mask))
        for offset in range(radius + blocks_per_mask)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_forest(members: pa.Table) -> pa.Table:
    """Build all BK-trees for a shard and return them as a single row."""
    members = members.sort_by(
        [(name, "ascending") for name in ("tree", "node", "fingerprint")]
    )
    tree_ids, fingerprints, nodes = columns_to_numpy(
        members, "tree", "fingerprint", "node"
    )
    columns = {
        "tree": tree_ids,
        "fingerprint": fingerprints,
        "parent": build_trees(tree_ids, fingerprints),
        "node": nodes,
    }
    list_columns = {
        name: list_array([0, len(values)], values) for name, values in columns.items()
    }
    return pa.table({"shard": members["shard"][:1]} | list_columns)


def _find_spanning_edges(forest: pa.Table, queries: pa.Table, radius: int) -> pa.Table:
    if not len(forest):
        return pa.table({"node": queries["node"][:0], "leader": queries["node"][:0]})
    *forest_arrays, index_nodes = (
        forest[name][0].values.to_numpy()
        for name in ("tree", "fingerprint", "parent", "node")
    )
    tree_ids, fingerprints, query_nodes = columns_to_numpy(
        queries, "tree", "fingerprint", "node"
    )
    nodes, node_indices = np.unique(
        np.concatenate([index_nodes, query_nodes]), return_inverse=True
    )
    leaders = np.arange(len(nodes))
    for query_indices, match_indices in BKForest(*forest_arrays).search(
        tree_ids, fingerprints, radius
    ):
        union_components(
            leaders,
            node_indices[len(index_nodes) + query_indices],
            node_indices[match_indices],
        )
    is_non_root = nodes[leaders] != nodes
    return pa.table({"node": nodes[is_non_root], "leader": nodes[leaders[is_non_root]]})
