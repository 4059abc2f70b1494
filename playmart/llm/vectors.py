"""What the vector searches share: which rows take part, and queries meeting all rows in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize

# A task holds one shard of the rows and one block of the queries, each of about so many vectors.
VECTORS_PER_PARTITION = 8192
HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64()})


@dataclass(frozen=True)
class PartitionedVectors:
    """Rows of a unique ``vec_id``, a ``vector`` of one ``dimension`` and one of ``parts`` parts."""

    rows: DataFrame
    dimension: int
    parts: int


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers. Null if that is unknown."""
    return (size(vector) > 0) & forall(vector, lambda value: F.abs(value) < math.inf)


def partition_vectors(
    rows: DataFrame, vector: Column, per_part: int, dimension: int = 0
) -> PartitionedVectors:
    """Deal the rows that have a ``vec_id`` and a ``vector`` out by id, so that copies are spread.

    Only vectors of the given ``dimension``, or else of the commonest, take part. Of several with
    the same id, the smallest does.
    """
    known = rows.select(col("vec_id").cast("long"), vector.alias("vector")).dropna()
    unique = materialize(
        known.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    sizes = unique.groupBy(size("vector").alias("size")).count()
    if dimension:
        sizes = sizes.filter(col("size") == dimension)
    dimension, count = sizes.orderBy(desc("count"), "size").first() or (dimension, 0)
    parts = math.ceil(count / per_part)
    part = pmod(xxhash64("vec_id"), lit(max(parts, 1))).cast("int")
    alike = unique.filter(size("vector") == dimension)
    return PartitionedVectors(alike.withColumn("part", part), dimension, parts)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def search_in_blocks(
    corpus: PartitionedVectors,
    queries: PartitionedVectors,
    search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Let every block of queries ``search`` every shard, and rank each query's ``k`` best hits.

    ``search`` gets a shard in the order of its ids and a block, and returns the query id, row id
    and score of its hits. Each task keeps only a query's best before hits are shuffled.
    """
    hit = HIT_SCHEMA.append(
        pa.field("score", {"long": pa.int64(), "double": pa.float64()}[score_type])
    )

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return hit.empty_table()
        return pa.table(list(search(shard.sort_by("vec_id"), block)), schema=hit)

    def cells(
        own: PartitionedVectors, name: str, other: PartitionedVectors, other_name: str
    ):
        others = explode(sequence(lit(0), lit(max(other.parts - 1, 0))))
        repeated = own.rows.withColumnRenamed("part", name).withColumn(
            other_name, others
        )
        return repeated.groupBy("shard", "block")

    shards = cells(corpus, "shard", queries, "block")
    blocks = cells(queries, "block", corpus, "shard")
    schema = f"query_id long, vec_id long, score {score_type}"
    hits = shards.cogroup(blocks).applyInArrow(search_cell, schema)
    best = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return best.select("query_id", col("position").alias("rank"), "vec_id", "score")


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that a search has ``found``; 1 if there are none."""
    marked = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("hit")),
        HIT_SCHEMA.names,
        "left",
    )
    share = marked.agg(avg(zeroifnull("hit"))).first()[0]
    return 1.0 if share is None else share
