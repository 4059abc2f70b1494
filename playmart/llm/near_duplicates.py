"""Detect near-duplicate documents using MinHash LSH, signature checks and connected components.

Documents with identical shingle sets are reduced to one representative. Those that share an LSH
bucket are sorted so that likely duplicates are adjacent, then split into blocks of bounded size.
Each task compares one or two blocks and returns a spanning forest, so pairs are never materialized.

The first pass compares within slightly overlapping blocks, which connects a cluster of near
duplicates of any size in linear time. The second pass is exhaustive: if a bucket still spans
several components, its members are compared with the blocks containing the other components. Only
pairs that provably have too many unique shingles are pruned, which keeps widely quoted text cheap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from playmart.llm.buffers import configure_arrow_batch_size, iter_text_slices
from playmart.llm.shingles import MinHash
from playmart.llm.tables import read_documents
from playmart.operators.graphs import connected_components
from playmart.operators.joins import fits_broadcast, hot_keys_from_counts, lookup_join
from playmart.operators.scans import scan_in_blocks, exclusive_running_sum
from playmart.session import shuffle_width
from playmart.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, which also bounds the number of documents per block.
_ROW_BYTES = 1024
# Both values are fractions of the block size.
_OVERLAP = 1 / 16
_MIN_BLOCK_FRACTION = 1 / 32


def _shingle_batch(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield small slices of the batch without ``text``, each paired with its shingle sets."""
    rows, offset = batch.drop_columns("text"), 0
    for text_slice in iter_text_slices(batch["text"]):
        yield rows.slice(offset, len(text_slice)), list(
            minhash.shingle_sets(text_slice)
        )
        offset += len(text_slice)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute ``weight``, ``n_shingles``, a shingle set ``fingerprint`` and ``buckets`` per row."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _shingle_batch(batch, minhash):
                buckets = minhash.buckets(minhash.signatures(sets))
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "weight": rows["weight"],
                        "n_shingles": pa.array(map(len, sets), pa.int64()),
                        "fingerprint": pa.array(
                            map(xxhash.xxh3_128_digest, sets), pa.binary()
                        ),
                        "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                    }
                )

    weighted = texts.withColumn(
        "weight", octet_length("text").cast("long") + _ROW_BYTES
    )
    schema = (
        "id long, weight long, n_shingles long, fingerprint binary, buckets array<long>"
    )
    return materialize(weighted.mapInArrow(sketch_partition, schema), "sketches")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, with its smallest ``id`` and row ``count``."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("id"),
        min_by("weight", "id").alias("weight"),
        first("buckets").alias("buckets"),
        count("*").alias("count"),
    )
    return materialize(representatives, "originals")


def _find_exact_duplicate_edges(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return edges from each id with a duplicated shingle set to that set's representative."""
    duplicated = representatives.filter(col("count") > 1)
    key = ["fingerprint"]
    sources = sketches.select(*key, col("id").alias("src"))
    targets = duplicated.select(*key, col("id").alias("dst"))
    return lookup_join(
        sources, targets, key, hot=hot_keys_from_counts(duplicated, key)
    ).select("src", "dst")


def _is_unique(rows: DataFrame, key: str) -> bool:
    return rows.groupBy(key).count().filter(col("count") > 1).isEmpty()


def _deduplicate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop duplicate rows so they don't inflate a block. Skip the text shuffle if ids are unique."""
    return texts if _is_unique(sketches, "id") else texts.distinct()


def _filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple labels, adding the smallest label as ``leader``."""
    buckets = members.groupBy("bucket").agg(
        F.min("label").alias("leader"),
        F.max("label").alias("last"),
        count("*").alias("count"),
    )
    multi_label = materialize(buckets.filter(col("leader") < col("last")), "buckets")
    hot_keys = hot_keys_from_counts(multi_label, ["bucket"])
    joined = lookup_join(
        members, multi_label.select("bucket", "leader"), ["bucket"], hot=hot_keys
    )
    return materialize(joined, "members")


def _compute_cumulative_weights(members: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each ``id`` with its ``label``, ``weight`` and total preceding weight (``ahead``)."""
    documents = members.groupBy("id", "label").agg(
        F.min("leader").alias("leader"), F.max("weight").alias("weight")
    )
    with_tiebreaker = documents.withColumn("lot", xxhash64("id"))
    cumulative = scan_in_blocks(
        with_tiebreaker, [], [*order, "lot"], ahead=exclusive_running_sum("weight")
    )
    return cumulative.select("id", "label", "weight", "ahead")


def _links(cells: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between labels that connect the near duplicates within each ``cell``."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        labels = cell["label"].to_numpy()
        sets = list(minhash.shingle_sets(cell["text"].combine_chunks()))
        merged = minhash.merge_linked(sets, labels)
        return pa.table({"src": labels, "dst": merged}).filter(labels != merged)

    grouped = cells.select("cell", "label", "text").groupBy("cell")
    return materialize(
        grouped.applyInArrow(find_cell_edges, "src long, dst long"), "links"
    )


def _find_link_candidates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``id`` that could match another of these texts, with a ``strong`` flag.

    A shingle unique to one text adds to the union but never the intersection, which gives an upper
    bound on Jaccard similarity. A text is ``strong`` if it could still reach the threshold against
    a text with equally many unique shingles. Every matching pair has at least one such text.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _shingle_batch(batch, minhash):
                shingles = pa.array(
                    [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
                )
                yield ids.append_column("shingles", shingles)

    shingled = texts.select("id", "text").mapInArrow(
        shingle_partition, "id long, shingles array<long>"
    )
    keyed_sets = shingled.withColumns(
        {"set_hash": xxhash64("shingles"), "size": F.size("shingles")}
    )
    keyed_sets = materialize(keyed_sets, "shingles")
    set_key = ["id", "set_hash", "size"]
    occurrences = keyed_sets.select(*set_key, explode("shingles").alias("shingle"))
    doc_frequencies = occurrences.groupBy("shingle").agg(
        count("*").alias("texts"), *(F.min(name).alias(name) for name in set_key)
    )
    unique_counts = doc_frequencies.filter(col("texts") == 1).groupBy(*set_key).count()
    set_stats = (
        keyed_sets.select(*set_key)
        .join(unique_counts, set_key, "left")
        .fillna({"count": 0})
    )
    size = col("size").cast("long")
    n_unique = col("count")
    candidates = set_stats.filter(minhash.reaches(size - n_unique, size))
    return candidates.groupBy("id").agg(
        bool_or(minhash.reaches(size - n_unique, size + n_unique)).alias("strong")
    )


def _assign_block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``id`` to the block pairs that compare it with the other labels in its buckets.

    Blocks shrink until there is one block pair per task, so that a single large remaining cluster
    is not processed by just one task.
    """
    cumulative = _compute_cumulative_weights(members, ["leader", "label"])
    total_bytes = cumulative.agg(F.sum("weight")).first()[0] or 0
    balanced_size = total_bytes / math.sqrt(2 * shuffle_width(members.sparkSession))
    block_size = min(block_bytes, max(balanced_size, _MIN_BLOCK_FRACTION * block_bytes))
    blocks = cumulative.select("id", floor(col("ahead") / block_size).alias("block"))
    block_members = materialize(
        members.select("bucket", "id", "label").join(blocks, "id"), "placed"
    )
    label_ranges = block_members.groupBy("bucket", col("block").alias("other")).agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    has_other_label = (col("low") != col("label")) | (col("high") != col("label"))
    cell = concat_ws("-", least("block", "other"), greatest("block", "other"))
    block_pairs = lookup_join(block_members, label_ranges, ["bucket"]).filter(
        has_other_label
    )
    return block_pairs.select("id", cell.alias("cell")).distinct()


def _find_near_duplicate_edges(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return edges that give the representatives the same components as all matching pairs would."""
    banded = representatives.select("id", "weight", explode("buckets").alias("bucket"))
    members = _filter_multi_label_buckets(banded.withColumn("label", col("id")))
    position = (col("ahead") / block_bytes).alias("position")
    block_positions = _compute_cumulative_weights(members, ["leader"]).select(
        "id", "label", position
    )
    candidates = materialize(
        texts.join(block_positions.hint("shuffle_hash"), "id"), "suspects"
    )

    blocks = array(floor("position"), floor(col("position") + _OVERLAP))
    block_edges = _links(
        candidates.withColumn("cell", explode(array_distinct(blocks))), minhash
    )
    components = connected_components(candidates.select("id").distinct(), block_edges)
    labels = materialize(components.withColumnRenamed("component", "label"), "labels")
    edges = labels.toDF("src", "dst")

    unresolved = _filter_multi_label_buckets(
        members.select("bucket", "id", "weight").join(labels, "id")
    )
    if unresolved.isEmpty():
        return edges
    unresolved_ids = unresolved.select("id", "label").distinct().hint("shuffle_hash")
    unresolved_texts = materialize(
        candidates.select("id", "text").join(unresolved_ids, "id"), "doubtful"
    )
    # Texts not flagged ``strong`` cannot match each other, so a shared label skips those pairs.
    pairing_label = struct(when(col("strong"), col("label")))
    eligible = unresolved.join(
        materialize(_find_link_candidates(unresolved_texts, minhash), "prospects"), "id"
    )
    cells = _assign_block_pairs(
        eligible.withColumn("label", pairing_label), block_bytes
    )
    return edges.union(
        _links(unresolved_texts.join(cells.hint("shuffle_hash"), "id"), minhash)
    )


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Every match is verified on the full shingle sets of untruncated texts. ``block_bytes`` bounds
    how much text a task holds at once; it does not limit which documents are compared.

    Null, empty and blank texts have no shingles and never match. The threshold is inclusive. Rows
    with the same ``doc_id`` share a component, and a row with a null ``doc_id`` has no matches and
    no component. Other columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = _compute_sketches(texts, minhash)
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    representatives = _deduplicate_sketches(valid_sketches)
    near_edges = _find_near_duplicate_edges(
        _deduplicate_texts(texts, valid_sketches), representatives, minhash, block_bytes
    )
    edges = near_edges.union(
        _find_exact_duplicate_edges(valid_sketches, representatives)
    )
    components = connected_components(sketches.select("id", "n_shingles"), edges)
    return components.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, with all columns.

    Ties on ``doc_id`` are broken by text in code point order. Rows with a null id are dropped. Null
    and empty texts never match, so they are kept. A sort is needed only if ids are not unique.
    """
    clusters = find_near_duplicates(documents, minhash)
    duplicate_ids = (
        clusters.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .distinct()
    )
    duplicate_ids = materialize(duplicate_ids, "surplus")
    rows = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    if not _is_unique(rows, "doc_id"):
        by_text = Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
        rows = rows.withColumn("place", row_number().over(by_text)).filter(
            col("place") == 1
        )
    ids_to_drop = (
        duplicate_ids
        if fits_broadcast(duplicate_ids)
        else duplicate_ids.hint("shuffle_hash")
    )
    return rows.join(ids_to_drop, "doc_id", "left_anti").select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))
