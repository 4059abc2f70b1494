"""Exact maximum inner product search, pruned by vector norm and by partial sums in an SVD basis.

Each shard is scanned in descending norm order, and a query stops early once the product of the
norms falls below its k-th score. Until then, a pair's inner product is summed over the leading
singular directions only. By Cauchy-Schwarz, the remaining directions add at most the product of the
residual norms. Only pairs whose upper bound reaches the k-th score are computed in full, using
integer arithmetic.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, floor, lit, transform, when

from playmart.llm.tables import read_embeddings
from playmart.llm.vectors import (
    VECTORS_PER_PARTITION,
    as_matrix,
    partition_vectors,
    is_finite,
    search_in_blocks,
)

# Fraction of a shard's energy captured by the leading singular directions. Only affects speed.
HEAD_ENERGY = 0.9
# Bounds are computed in floating point, so they are widened by much more than the rounding error.
_BOUND_TOLERANCE = 1e-9
_MAX_SQUARED_LENGTH = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERIES_AT_ONCE = 256
_ROWS_AT_ONCE = 1024
_PRODUCTS_AT_ONCE = 1 << 18


def _quantise_embedding(scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if a score could overflow."""
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, value: acc + value * value)
    is_valid = is_finite(col("embedding")) & (squared_norm < _MAX_SQUARED_LENGTH)
    return when(is_valid, transform(scaled, lambda value: floor(value)))


def _compute_bounding_vectors(
    vectors: np.ndarray, directions: np.ndarray, head_dims: int
) -> np.ndarray:
    """Return leading components, residual norm and slack, whose inner products bound the scores."""
    rotated = vectors @ directions
    residual_norms = np.linalg.norm(rotated[:, head_dims:], axis=1)
    slack = np.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(rotated, axis=1)
    return np.column_stack([rotated[:, :head_dims], residual_norms, slack])


class SortedShard:
    """Integer vectors sorted by descending norm, with precomputed bounding vectors for pruning."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        float_vectors = self.vectors.astype(float)
        self.directions, energies, _ = np.linalg.svd(float_vectors.T @ float_vectors)
        self.head = (
            np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum()) + 1
        )
        self.bounding = _compute_bounding_vectors(
            float_vectors, self.directions, self.head
        )
        self.products_computed = 0

    def _products(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        self.products_computed += len(row_idx)
        scores = np.empty(len(row_idx), np.int64)
        batch_size = max(_PRODUCTS_AT_ONCE // queries.shape[1], 1)
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[row_idx[batch]]
            )
        return scores

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` per query as query ids, row ids and scores, excluding self-matches."""
        norm_bounds = np.linalg.norm(queries, axis=1) * (1 + _BOUND_TOLERANCE)
        bounding_vectors = _compute_bounding_vectors(
            queries, self.directions, self.head
        )
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)
        start = 0
        while start < len(self.ids):
            active = np.flatnonzero(norm_bounds * self.lengths[start] >= scores[:, -1])
            if not len(active):
                break
            # Grow batches with the rows scanned, so pruning thresholds are tight for the large ones.
            end = start + min(start + k, _ROWS_AT_ONCE)
            upper_bounds = bounding_vectors[active] @ self.bounding[start:end].T
            query_idx, row_idx = np.nonzero(upper_bounds >= scores[active, -1:])
            query_idx = active[query_idx]
            row_idx = row_idx + start
            exact_scores = self._products(queries, query_idx, row_idx)
            is_hit = (exact_scores >= scores[query_idx, -1]) & (
                self.ids[row_idx] != query_ids[query_idx]
            )
            ids, scores = _merge_top_k(
                ids,
                scores,
                query_idx[is_hit],
                self.ids[row_idx[is_hit]],
                exact_scores[is_hit],
            )
            start = end
        has_score = scores != _NO_SCORE
        return query_ids[np.nonzero(has_score)[0]], ids[has_score], scores[has_score]


def _merge_top_k(
    ids, scores, query_idx, new_ids, new_scores
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits for the queries in ``query_idx`` into the top-k lists, one row per query."""
    num_queries, k = scores.shape
    all_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    ids = np.append(ids, new_ids)
    scores = np.append(scores, new_scores)
    order = np.lexsort((ids, -scores, all_query_idx))
    top_k = order[
        np.searchsorted(all_query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return ids[top_k], scores[top_k]


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    sorted_shard = SortedShard(shard["vec_id"].to_numpy(), as_matrix(shard["vector"]))
    batches = (
        block.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(block), _QUERIES_AT_ONCE)
    )
    hits = [
        sorted_shard.best(batch["vec_id"].to_numpy(), as_matrix(batch["vector"]), k)
        for batch in batches
    ]
    return tuple(map(np.concatenate, zip(*hits)))


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    per_part: int = VECTORS_PER_PARTITION,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Components are quantised to
    ``floor(scale * x)``, so scores are exact integers. A query's own id is excluded, and ties go to
    the smaller id.

    A row is dropped if its id is null, or if its vector is null, empty, not of the most common
    dimension, contains null or non-finite components, or has a norm that could overflow a score.
    Rows are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    corpus = partition_vectors(embeddings, _quantise_embedding(scale), per_part)
    query_vectors = partition_vectors(
        queries, _quantise_embedding(scale), per_part, corpus.dimension
    )
    return search_in_blocks(
        corpus, query_vectors, partial(_search_shard, k=k), k, "long"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner product matches for each embedding whose id is a multiple of 100."""
    embeddings = read_embeddings(spark, data_dir)
    return top_inner_products(embeddings, embeddings.filter(col("vec_id") % 100 == 0))
