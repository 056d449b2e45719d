"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index.

Each vector is assigned to a cell (see `multi_index`). The cells are concatenated and split into
equal-sized shards, so a skewed cell spans several shards. A query probes cells, nearest first, until
it has enough candidates, and is routed to their shards for exact reranking. The search depth is
calibrated against a brute-force search of the full table for a sample of queries.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    xxhash64,
)

from formcast.llm.arrays import (
    sizes_to_offsets,
    list_array,
    mix64,
    columns_to_numpy,
    concat_ranges,
)
from formcast.llm.multi_index import Codebooks
from formcast.llm.shards import cogroup_with_salting, materialize

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell long"
_ROWS_PER_CELL = 16
_MAX_CENTROIDS = 512
_QUERIES_PER_TASK = 4096
# Well above the floating-point error that can misorder two cosine scores in a matrix product.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings.

    Codebooks are fitted on at most `fit_rows` vectors, and `shard_rows` caps the shard size. The
    search depth is calibrated to reach the target `recall` on a sample of `audit_queries` queries.
    """

    recall: float = 0.97
    audit_queries: int = 256
    fit_rows: int = 20_000
    shard_rows: int = 2**16


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties
    are broken by the smaller id. Rows are dropped if the id is null, or if the vector is null, zero,
    not of the most common length in `vectors`, or has a null or non-finite component. Duplicate
    rows count once. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    length, n_rows = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    if not n_rows:
        return _top_k_per_query(spark.createDataFrame([], _CANDIDATE_SCHEMA), k).drop(
            "cell"
        )
    vectors, queries = (
        df.filter(size("vector") == length).distinct() for df in (vectors, queries)
    )
    vectors, queries = materialize(vectors), materialize(queries)

    n_centroids = min(math.isqrt(n_rows // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _l2_normalize(_to_matrix(_sample_vectors(vectors, config.fit_rows), length)),
        n_centroids,
    )
    entries = vectors.mapInArrow(
        partial(_assign_cells, codebooks, length),
        "vec_id long, vector array<double>, cell long",
    )
    entries = materialize(entries)
    cells, counts = columns_to_numpy(
        entries.groupBy("cell").count().toArrow(), "cell", "count"
    )
    shard_rows = min(
        config.shard_rows, math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    )
    index = _IndexMetadata(
        codebooks,
        sizes_to_offsets(np.bincount(cells, counts, codebooks.n_cells)),
        shard_rows,
        length,
        k,
    )

    depth = _calibrate_search_depth(
        index, entries, _sample_vectors(queries, config.audit_queries), config.recall
    )
    log.info("Each query reranks at least %d of %d vectors.", depth, n_rows)
    shards = entries.mapInArrow(
        index.sharded, "vec_id long, vector array<double>, cell long, shard long"
    )
    probes_df = queries.repartition("vec_id").mapInArrow(
        partial(index.probes, depth),
        "vec_id long, vector array<double>, shard long, cells array<int>",
    )
    groups = cogroup_with_salting(
        shards, materialize(probes_df), lit(1), _QUERIES_PER_TASK
    )
    return _top_k_per_query(
        groups.applyInArrow(
            lambda shard, probes: index.rerank(shard, probes), _CANDIDATE_SCHEMA
        ),
        k,
    ).drop("cell")


@dataclass(frozen=True)
class _IndexMetadata:
    """Index metadata shared by all tasks. Cell `c` occupies the slot range `slots[c]` to `slots[c + 1]`."""

    codebooks: Codebooks
    slots: np.ndarray
    shard_rows: int
    length: int
    k: int

    def sharded(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = columns_to_numpy(batch, "vec_id", "cell")
            slots = self.slots[cells] + mix64(ids).view(np.int64) % (
                self.slots[cells + 1] - self.slots[cells]
            )
            yield batch.append_column("shard", pa.array(slots // self.shard_rows))

    def probes(
        self, depth: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `cells` to probe per query and shard, covering at least `depth` entries per query."""
        cell_sizes = np.diff(self.slots).tolist()
        for batch in batches:
            for row, query in enumerate(_l2_normalize(_to_matrix(batch, self.length))):
                cells, remaining = [], depth
                for cell in filter(
                    cell_sizes.__getitem__, self.codebooks.nearest_first(query)
                ):
                    cells.append(cell)
                    if (remaining := remaining - cell_sizes[cell]) <= 0:
                        break
                cells = np.sort(cells).astype(np.int32)
                first_shard = self.slots[cells] // self.shard_rows
                last_shard = (self.slots[cells + 1] - 1) // self.shard_rows
                shards, counts = np.unique(
                    concat_ranges(first_shard, last_shard - first_shard + 1),
                    return_counts=True,
                )
                probe_batch = batch.take(np.full(len(shards), row)).append_column(
                    "shard", pa.array(shards)
                )
                yield probe_batch.append_column(
                    "cells",
                    list_array(
                        sizes_to_offsets(counts),
                        np.repeat(cells, last_shard - first_shard + 1),
                    ),
                )

    def rerank(self, shard: pa.Table, probes: pa.Table) -> pa.Table:
        """Return each query's top `k` entries from the cells it probes in this shard."""
        index_shard = _IndexShard(shard.sort_by("cell"), self.length)

        def find_cell_rows(cells: pa.ListScalar) -> np.ndarray:
            starts, ends = (
                np.searchsorted(index_shard.cells, cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            return concat_ranges(starts, ends - starts)

        return index_shard.nearest(probes, map(find_cell_rows, probes["cells"]), self.k)

    def brute_force(
        self, queries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        all_rows = [slice(None)] * len(queries)
        for batch in batches:
            yield from _IndexShard(batch, self.length).nearest(
                queries, all_rows, self.k
            ).to_batches()


class _IndexShard:
    """A subset of the indexed vectors, held in memory by one task."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, length: int):
        self.ids, self.cells = columns_to_numpy(rows, "vec_id", "cell")
        self._units = _l2_normalize(_to_matrix(rows, length))

    def nearest(
        self, queries: pa.Table, candidates: Iterable[np.ndarray | slice], k: int
    ) -> pa.Table:
        """Return each query's top `k` candidate rows by cosine similarity."""
        query_ids = queries["vec_id"].to_numpy()
        all_rows = np.arange(len(self.ids))
        neighbours, scores = [], []
        for query_id, query, rows in zip(
            query_ids,
            _l2_normalize(_to_matrix(queries, self._units.shape[1])),
            candidates,
        ):
            approx_scores = np.where(
                self.ids[rows] == query_id, -np.inf, self._units[rows] @ query
            )
            threshold = (
                np.partition(approx_scores, -k)[-k] - _ROUNDING_TOLERANCE
                if len(approx_scores) > k
                else -np.inf
            )
            rows = all_rows[rows][approx_scores > threshold]
            # Sum row by row so that identical vectors get identical scores regardless of position.
            exact_scores = (self._units[rows] * query).sum(axis=1)
            top_k = np.lexsort([self.ids[rows], -exact_scores])[:k]
            neighbours.append(rows[top_k])
            scores.append(exact_scores[top_k])
        rows = np.concatenate([all_rows[:0], *neighbours])
        return pa.table(
            {
                "query_id": np.repeat(query_ids, list(map(len, neighbours))),
                "vec_id": self.ids[rows],
                "score": np.concatenate([[], *scores]),
                "cell": self.cells[rows],
            }
        )


def _calibrate_search_depth(
    index: _IndexMetadata, entries: DataFrame, queries: pa.Table, recall: float
) -> int:
    """Return the number of entries to scan per query to reach the target `recall` on the sampled queries."""
    ground_truth = _top_k_per_query(
        entries.mapInArrow(partial(index.brute_force, queries), _CANDIDATE_SCHEMA),
        index.k,
    ).toArrow()
    query_ids, cells = columns_to_numpy(ground_truth, "query_id", "cell")
    cell_sizes, depths = np.diff(index.slots), []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _l2_normalize(_to_matrix(queries, index.length))
    ):
        probe_order = np.fromiter(index.codebooks.nearest_first(query), np.int64)
        depths.extend(
            sizes_to_offsets(cell_sizes[probe_order])[
                np.argsort(probe_order)[cells[query_ids == query_id]]
            ]
            + 1
        )
    return max(int(np.quantile(depths or [0], recall, method="higher")), index.k + 1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return rows.filter(
        isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _sample_vectors(rows: DataFrame, sample_size: int) -> pa.Table:
    return rows.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()


def _assign_cells(
    codebooks: Codebooks, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.cells(_l2_normalize(_to_matrix(batch, length))))
        )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(col("rank") <= k)


def _to_matrix(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), length)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, first scaling by a power of two to avoid overflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
