"""Approximate nearest neighbour search by inner product, using a permutation index.

A vector is represented by its nearest pivots, ordered by distance; vectors with similar directions
have similar pivot orderings. Each shard builds an inverted index with one posting list per pivot. A
query reads only the posting lists of its own pivots, ranks the rows by Spearman's footrule, and
reranks the top candidates by exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exists, when, xxhash64

from playmart.llm.tables import read_embeddings
from playmart.llm.vectors import (
    VECTORS_PER_PARTITION,
    PartitionedVectors,
    as_matrix,
    partition_vectors,
    is_finite,
    search_in_blocks,
)
from playmart.sources.scratch import materialize

_ROWS_PER_BATCH = 2048


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (vectors / max_abs / scaled_norms).astype(np.float32), (
        max_abs * scaled_norms
    ).ravel()


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots by angle, nearest first."""
    distances = -(_normalise_vectors(vectors)[0].astype(float) @ pivots.T)
    nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


class InvertedFiles:
    """Inverted index from each pivot to the rows that contain it and its position in each."""

    def __init__(self, permutations: np.ndarray, pivot_count: int):
        self.size, self.prefix = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        self._sizes = np.bincount(permutations.ravel(), minlength=pivot_count)
        ends = np.cumsum(self._sizes)
        self._rows = np.split(order // self.prefix, ends)
        self._places = np.split((order % self.prefix).astype(np.int16), ends)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance (sum of absolute position differences) to every row.

        A missing pivot takes position ``prefix``. Rows with no shared pivots have the maximum
        distance, and each shared pivot reduces it by ``2 * (prefix - max(query_pos, row_pos))``.
        """
        pivots = permutation.tolist()
        query_pos = np.repeat(
            np.arange(self.prefix, dtype=np.int16), self._sizes[pivots]
        )
        max_pos = np.maximum(
            query_pos, np.concatenate([self._places[pivot] for pivot in pivots])
        )
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        weighted_overlap = np.bincount(rows, self.prefix - max_pos, self.size)
        return self.prefix * (self.prefix + 1) - 2 * weighted_overlap


@dataclass(frozen=True)
class Pivots:
    """Pivot directions and a linear fit that estimates cosine similarity from footrule distance."""

    directions: np.ndarray
    prefix: int
    intercept: float = 1.0
    slope: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, max_pivots: int, prefix: int) -> Pivots:
        """Select pivots by farthest-first traversal, so duplicate vectors yield only one pivot."""
        directions, _ = _normalise_vectors(sample)
        selected = [0]
        max_similarity = directions @ directions[0]
        while len(selected) < max_pivots and max_similarity.min() < 1 - 1e-6:
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, directions @ directions[selected[-1]]
            )
        pivots = cls(directions[selected], min(prefix, len(selected)))

        permutations = _find_nearest_pivots(
            directions, pivots.directions, pivots.prefix
        )
        index = InvertedFiles(permutations, len(selected))
        distances = np.concatenate(
            [index.footrule(probe) for probe in permutations[-32:]]
        )
        cosines = (directions[-32:] @ directions.T).ravel()
        if not np.ptp(distances):
            return pivots
        slope, intercept = np.polyfit(distances, cosines, 1)
        return replace(pivots, intercept=intercept, slope=slope)


def _with_permutations(
    vectors: PartitionedVectors, pivots: Pivots
) -> PartitionedVectors:
    @arrow_udf("array<short>")
    def compute_permutations(batch: pa.Array) -> pa.Array:
        permutations = []
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            matrix = as_matrix(pa.chunked_array([batch.slice(start, _ROWS_PER_BATCH)]))
            permutations.extend(
                _find_nearest_pivots(matrix, pivots.directions, pivots.prefix)
            )
        return pa.array(permutations, pa.list_(pa.int16()))

    indexed_df = vectors.rows.withColumn("permutation", compute_permutations("vector"))
    return replace(vectors, rows=materialize(indexed_df, "permutations"))


def _partition_valid_vectors(
    df: DataFrame, per_part: int, dimension: int = 0
) -> PartitionedVectors:
    vector = col("embedding")
    is_valid = is_finite(vector) & exists(vector, lambda value: value != 0)
    return partition_vectors(df, when(is_valid, vector), per_part, dimension)


@dataclass(frozen=True)
class PermutationIndex:
    """Search index over the valid rows of a table with ``vec_id`` and ``embedding`` columns.

    A row is dropped if its id is null, or if its vector is null, empty, zero, not of the most
    common dimension, or contains null or non-finite components. Rows are deduplicated by id, and
    other columns are ignored. The same rules apply to queries.
    """

    pivots: Pivots
    corpus: PartitionedVectors
    per_part: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 1024,
        prefix: int = 64,
        sample_size: int = 4096,
        per_part: int = VECTORS_PER_PARTITION,
    ) -> PermutationIndex:
        """Select pivots from ``sample_size`` rows and index every row by its ``prefix`` nearest."""
        if not 0 < prefix <= pivots <= np.iinfo(np.int16).max:
            raise ValueError(
                "prefix and pivots must satisfy 0 < prefix <= pivots < 32768."
            )
        corpus = _partition_valid_vectors(embeddings, per_part)
        sample = corpus.rows.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        matrix = as_matrix(sample["vector"]) if len(sample) else np.ones((1, 1))
        fitted_pivots = Pivots.fit(matrix, pivots, prefix)
        return cls(fitted_pivots, _with_permutations(corpus, fitted_pivots), per_part)

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_fraction: float = 0.1,
        rerank_factor: int = 15,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Each shard reranks ``rerank_fraction`` of its rows, but at least ``rerank_factor * k``;
        higher values improve recall. The footrule only reflects angles, so its estimate is scaled by
        each row's norm. Scores are exact inner products in double precision, and ties go to the
        smaller id. A query's own id is excluded, and an empty index returns no rows.
        """
        pivots = self.pivots

        def search_shard(shard: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
            ids = shard["vec_id"].to_numpy()
            vectors = as_matrix(shard["vector"]).astype(float)
            _, norms = _normalise_vectors(vectors)
            index = InvertedFiles(
                as_matrix(shard["permutation"]), len(pivots.directions)
            )
            # Count duplicate vectors as one candidate so they don't exhaust the rerank budget.
            _, distinct = np.unique(vectors, axis=0, return_index=True)
            num_candidates = (
                max(math.ceil(rerank_fraction * len(ids)), rerank_factor * k) + 1
            )
            cutoff = max(len(distinct) - num_candidates, 0)
            query_matrices = (
                as_matrix(block[name]) for name in ("vector", "permutation")
            )
            hits = []
            for query_id, vector, permutation in zip(
                block["vec_id"].to_numpy(), *query_matrices
            ):
                estimates = norms * (
                    pivots.intercept + pivots.slope * index.footrule(permutation)
                )
                rows = np.flatnonzero(
                    estimates >= np.partition(estimates[distinct], cutoff)[cutoff]
                )
                rows = rows[ids[rows] != query_id]
                scores = (vectors[rows] * vector).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:k]
                hits.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
            return tuple(map(np.concatenate, zip(*hits)))

        valid_queries = _partition_valid_vectors(
            queries, self.per_part, pivots.directions.shape[1]
        )
        indexed_queries = _with_permutations(valid_queries, pivots)
        return search_in_blocks(self.corpus, indexed_queries, search_shard, k, "double")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for each embedding whose id is a multiple of 20."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return PermutationIndex.build(embeddings).search(queries, k=20)
