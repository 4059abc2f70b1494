"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in pseudorandom order, once per epoch. A document's virtual finish
time is the inclusive running sum of sizes in its queue, divided by the source's weight. The queues
are merged by finish time and truncated at the budget. Running sums are range-partitioned, so a
skewed source is spread over many tasks. Texts are shuffled only when ordered output is requested.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playmart.llm.tables import read_documents
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows
from playmart.operators.scans import scan_in_blocks, exclusive_running_sum
from playmart.sources.scratch import materialize

WeightFunction = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based index to its weight."""


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def get_weight(source: Column, index: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return coalesce(*cases, lit(0))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return lambda source, index: lit(list(cycle))[(index % len(cycle)).cast("int")]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget_share`` times the corpus, capped at ``max_epochs`` epochs."""

    weights: WeightFunction
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be positive."
            )


TRAINING_MIX_CONFIG = MixConfig(
    cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")))


def _compute_document_sizes(
    documents: DataFrame, size: Column | None, *extra_cols: Column
) -> DataFrame:
    doc_size = word_count("text") if size is None else greatest(size, lit(0))
    # Wrap the source in a struct to get a null-safe join and grouping key.
    queue = struct("source").alias("queue")
    return documents.select(
        "doc_id", queue, doc_size.cast("long").alias("size"), *extra_cols
    )


def _epoch_queue_positions(recipe: MixConfig) -> Column:
    """Return a document's sort keys within its source queue, one per epoch."""

    def queue_position(epoch: Column) -> Column:
        random_key = xxhash64(lit(recipe.seed), epoch, "doc_id", "size")
        return struct(epoch.alias("epoch"), random_key.alias("lot"))

    return transform(sequence(lit(1), lit(recipe.max_epochs)), queue_position)


def _compute_source_targets(
    doc_sizes: DataFrame, recipe: MixConfig
) -> tuple[DataFrame, float]:
    """Return each queue's ``source_size``, ``weight`` and ``target``, plus the total budget."""
    totals = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_name = col("queue.source")
    indexed = number_rows(totals, [source_name.isNull(), source_name], "place")
    weight = greatest(
        recipe.weights(source_name, col("place")).cast("double"), lit(0.0)
    )
    sources = indexed.withColumn("weight", weight)
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = recipe.budget_share * (total_size or 0)

    # Water-filling: sources are exhausted in order of capacity / weight. Each possible cutoff gives
    # a candidate level (remaining budget / remaining weight), and the true level is their maximum.
    capacity = col("source_size") * recipe.max_epochs
    weighted = sources.filter(col("weight") > 0).withColumn(
        "dry_at", capacity / col("weight")
    )
    running_totals = scan_in_blocks(
        weighted,
        [],
        ["dry_at", "place"],
        spent=exclusive_running_sum(capacity),
        gone=exclusive_running_sum("weight"),
    )
    candidate_levels = try_divide(
        budget - col("spent"), lit(total_weight) - col("gone")
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least(capacity.cast("double"), level * col("weight"))
    return materialize(sources.withColumn("target", target), "targets"), budget


def _build_schedule(
    doc_sizes: DataFrame, targets: DataFrame, budget: float, recipe: MixConfig
) -> DataFrame:
    """Return each scheduled queue entry with its ``finish`` time and ``offset`` in the mix."""
    entries = doc_sizes.filter(col("size") > 0).withColumn(
        "turn", explode(_epoch_queue_positions(recipe))
    )
    queued = scan_in_blocks(
        entries, ["queue"], ["turn"], ahead=exclusive_running_sum("size")
    )
    within_target = lookup_join(queued, targets, ["queue"]).filter(
        col("ahead") < col("target")
    )
    finish = ((col("ahead") + col("size")) / col("weight")).alias("finish")
    finish_times = materialize(
        within_target.select("doc_id", "queue", "turn", "size", finish), "finish-times"
    )
    merged = scan_in_blocks(
        finish_times, [], ["finish", "queue"], offset=exclusive_running_sum("size")
    )
    return merged.filter(col("offset") + col("size") / 2 <= budget)


def _with_copy_counts(
    rows: DataFrame, doc_sizes: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add a ``copies`` column, derived from each source's last scheduled queue position."""
    targets, budget = _compute_source_targets(doc_sizes, recipe)
    schedule = _build_schedule(doc_sizes, targets, budget, recipe)
    last_positions = schedule.groupBy("queue").agg(F.max("turn").alias("last_turn"))
    cutoffs = materialize(targets.join(last_positions, "queue", "left"), "cuts")
    within_cutoff = F.filter(
        _epoch_queue_positions(recipe), lambda pos: pos <= col("last_turn")
    )
    copies = when(col("size") > 0, F.size(within_cutoff)).otherwise(0)
    return lookup_join(rows, cutoffs, ["queue"]).withColumn("copies", copies)


def plan_mix(
    documents: DataFrame, recipe: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``size`` defaults to the word count. A source's target is its weighted share of the budget,
    capped at its capacity; any shortfall is redistributed to the other sources. Documents are never
    split, so each source ends within one of its documents of its target, and the mix within half a
    document of the budget. Sampling depends only on ids, sizes and the seed.

    Even a text longer than its source's target is either included in full or skipped. Null is
    treated as a regular source. Null, empty and blank texts have size 0 and are never sampled.
    Rows with the same source, size and ``doc_id``, null or not, get the same copy count. Ties in
    finish time are broken by source. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(_compute_document_sizes(documents, size), "sizes")
    plan = _with_copy_counts(doc_sizes, doc_sizes, recipe)
    return plan.select(
        "doc_id", "queue.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame, recipe: MixConfig, size: Column | None = None
) -> DataFrame:
    """Repeat each row according to its ``plan_mix`` copy count, preserving all columns."""
    rows = _compute_document_sizes(documents, size, struct("*").alias("row"))
    plan = _with_copy_counts(rows, materialize(rows.drop("row"), "sizes"), recipe)
    return plan.select(inline(array_repeat("row", "copies")))


def mix_in_order(
    documents: DataFrame, recipe: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the rows of ``mix_sources`` in schedule order, range-sorted by ``mix_offset``.

    The offset is the total size of all preceding rows. Training can stop at any point: in every
    prefix, sources that are not yet exhausted follow their weights, and no source repeats a document
    before completing the epoch. Rows with the same source, size and ``doc_id`` share the offset of
    the first such row. An existing ``mix_offset`` column is replaced.
    """
    rows = _compute_document_sizes(documents, size, struct("*").alias("row"))
    doc_sizes = materialize(rows.drop("row"), "sizes")
    schedule = _build_schedule(
        doc_sizes, *_compute_source_targets(doc_sizes, recipe), recipe
    )
    join_key = struct("doc_id", "queue", "size").alias("identity")
    epoch_offsets = schedule.groupBy(join_key, "turn").agg(
        F.min("offset").alias("offset")
    )
    doc_offsets = epoch_offsets.groupBy("identity").agg(
        collect_list("offset").alias("offsets")
    )
    joined = lookup_join(
        rows.select(join_key, "row"), materialize(doc_offsets, "places"), ["identity"]
    )
    copies = joined.select("row", explode("offsets").alias("offset"))
    with_offset = copies.select(
        col("row").withField("mix_offset", col("offset")).alias("row")
    )
    return with_offset.select("row.*").orderBy("mix_offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )
