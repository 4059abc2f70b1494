"""Tests for exact and approximate nearest neighbour search, compared with brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playmart.llm.permutation_index import (
    InvertedFiles,
    PermutationIndex,
    approximate_neighbours,
)
from playmart.llm.top_k import SortedShard, exact_neighbours, top_inner_products
from playmart.llm.vectors import recall
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    sql_path,
)
from tests.llm.corpora import read_table_rows, with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 0.0]),
    (904, [1.0, -math.inf, 0.0]),
    (905, [1.0, 2.0]),
    (None, [1.0, 1.0, 1.0]),
]
HITS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table))


def brute_force_top_k(vectors: np.ndarray, step: int, k: int) -> list[tuple]:
    """Return the top-k neighbours of every ``step``-th vector, using row indices as IDs."""
    hits = []
    for query_id in range(0, len(vectors), step):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def generate_vectors(count: int, dimension: int) -> np.ndarray:
    """Generate random vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.3, 1, (count, dimension)) * rng.lognormal(0, 0.7, (count, 1))
    vectors[::3] = 3 * vectors[1]
    return vectors.astype(np.float32).astype(float)


def test_exact_neighbours_match_sql(spark, large_dir):
    result_df = exact_neighbours(spark, large_dir)
    assert_matches_sql(result_df, sql_path(exact_neighbours).read_text(), large_dir)
    assert "Join" not in get_physical_plan(result_df)


def test_exact_search_across_shards_with_ties_and_invalid_rows(spark):
    vectors = generate_vectors(400, 3)
    vectors[10] = 0
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(
        spark, [*rows, *rows[:5], *INVALID_VECTORS, (906, [3e38, 1.0, 1.0])]
    )
    hits_df = top_inner_products(df, df.filter("vec_id % 2 = 0"), k=7, per_part=60)
    assert_rows(
        hits_df, brute_force_top_k(np.floor(1024 * vectors).astype(np.int64), 2, 7)
    )


def test_bounds_prune_most_inner_products():
    vectors = np.floor(1024 * generate_vectors(9000, 32)[1::3]).astype(np.int64)
    ids = np.arange(len(vectors))
    shard = SortedShard(ids, vectors)
    hits = zip(*(column.tolist() for column in shard.best(ids[::50], vectors[::50], 5)))
    assert list(hits) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, 50, 5)
    ]
    assert shard.products_computed < 0.05 * len(ids) * len(ids[::50])


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_approximate_neighbours_have_exact_scores_and_high_recall(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    embedding_rows = sorted(
        read_table_rows(folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    hits_df = approximate_neighbours(spark, folder)
    exact_hits = brute_force_top_k(vectors, 20, 20)
    assert recall(hits_df, spark.createDataFrame(exact_hits, HITS_SCHEMA)) >= 0.95
    rows = sorted(collect_rows(hits_df))
    assert [row[:2] for row in rows] == [row[:2] for row in exact_hits]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert query_id != vec_id and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], abs=1e-14
        )


def test_recall_is_high_with_varying_norms_and_duplicate_vectors(spark):
    vectors = generate_vectors(6000, 24)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(df, per_part=2000)
    assert index.corpus.rows.count() == 6000
    hits_df = index.search(df.filter(col("vec_id") % 50 == 0), 10)
    assert (
        recall(
            hits_df,
            spark.createDataFrame(brute_force_top_k(vectors, 50, 10), HITS_SCHEMA),
        )
        >= 0.95
    )


def test_small_index_returns_all_valid_rows_and_breaks_ties_by_id(spark):
    vectors = np.array([[1.0, 0, 0], [0, 2, 0], [0, 2, 0], [-1, 1, 0]])
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, [*rows, rows[0], *INVALID_VECTORS, (906, [0.0, 0.0, 0.0])])
    assert_rows(
        PermutationIndex.build(df, per_part=2).search(df, 20),
        brute_force_top_k(vectors, 1, 20),
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS[:3], [(0, [1.0, 2.0])]])
def test_search_returns_empty_when_no_neighbours_exist(spark, rows):
    df = embeddings(spark, rows)
    assert collect_rows(top_inner_products(df, df)) == []
    assert collect_rows(PermutationIndex.build(df).search(df, 3)) == []


def test_inverted_files_compute_spearman_footrule_distance():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(12)[:4] for _ in range(30)])
    ranks = np.full((30, 12), 4)
    np.put_along_axis(ranks, permutations, np.arange(4), axis=1)
    distances = InvertedFiles(permutations, 12).footrule(permutations[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
