"""Detect license notices with MinHash LSH over sliding windows, using only DataFrame operations.

Templates are grouped into scales by length. At each scale, a text is split into windows with 50%
overlap, so any span as long as the scale fits entirely in one window. Windows keep only shingles
that occur in a template of that scale, since no others contribute to containment, and windows with
too few are pruned early. LSH bands retrieve candidate templates for the remaining windows, and each
candidate is verified by exact containment: the fraction of its shingles present in the window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from playmart.llm.license_texts import TEMPLATES
from playmart.llm.spans import let
from playmart.llm.tables import read_documents
from playmart.sources.scratch import materialize

SHINGLE_WORDS = 3
# These limits bound the broadcast size, since all broadcast data is derived from the templates.
MAX_TEMPLATES = 5000
MAX_TEMPLATE_CHARACTERS = 1_000_000
# Inserted words can lengthen a notice by this factor and it will still fit in one window.
_WINDOW_LENGTH_FACTOR = 1.25
_TEXT_KEY = ["doc_id", "text_hash"]


def compute_required_bands(similarity: float, rows: int, miss_chance: float) -> int:
    """Return the band count for a miss rate of at most ``miss_chance`` at a Jaccard similarity."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(similarity**rows)))


def _hash_shingles(text: Column) -> Column:
    """Hash each shingle of ``SHINGLE_WORDS`` words, ignoring case and punctuation."""

    def hash_ngrams(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            start_words,
            lambda word, i: xxhash64(
                word, *(words[i + n] for n in range(1, SHINGLE_WORDS))
            ),
        )

    return let(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), hash_ngrams)


def _compute_lsh_buckets(shingles: Column, rows: int) -> Column:
    """Return one bucket key for each of a row's ``bands``, hashed from ``rows`` MinHash values."""

    def min_hash(seed: Column) -> Column:
        return array_min(transform(shingles, lambda shingle: xxhash64(seed, shingle)))

    def hash_band(band: Column) -> Column:
        return xxhash64("scale", *(min_hash(band * rows + row) for row in range(rows)))

    return transform(sequence(lit(1), "bands"), hash_band)


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    min_containment: float,
    rows: int,
    miss_chance: float,
) -> DataFrame:
    """Build one row per template with its shingles (``wanted``), ``scale`` and scale settings."""
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"There must be 1 to {MAX_TEMPLATES} templates.")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    exploded = posexplode(lit([list(pair) for pair in templates])).alias(
        "template", "pair"
    )
    pairs = spark.range(1, numPartitions=1).select(exploded)
    shingled = pairs.withColumns(
        {"license": col("pair")[0], "all": _hash_shingles(col("pair")[1])}
    )
    scale = F.pow(2, ceil(log2(_WINDOW_LENGTH_FACTOR * size("all")))).cast("int")
    with_scale = shingled.select(
        "template",
        "license",
        array_distinct("all").alias("wanted"),
        scale.alias("scale"),
    )

    min_hits, bands = {}, {}
    for width, min_size in (
        with_scale.groupBy("scale").agg(F.min(size("wanted"))).collect()
    ):
        if not min_size:
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
        min_hits[width] = math.ceil(min_containment * min_size - 1e-9)
        # Worst case: a window barely matches the smallest template and is full of other shingles.
        similarity = (
            min_containment * min_size / (2 * width + (1 - min_containment) * min_size)
        )
        bands[width] = compute_required_bands(similarity, rows, miss_chance)

    def lookup_by_scale(values: dict[int, int]) -> Column:
        return map_from_arrays(lit(list(values)), lit(list(values.values())))[
            col("scale")
        ]

    return materialize(
        with_scale.withColumns(
            {"least": lookup_by_scale(min_hits), "bands": lookup_by_scale(bands)}
        ),
        "templates",
    )


def _find_candidate_windows(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Return windows that could match a template, with their (``word``, ``shingle``) ``hits``."""
    scale_cols = ["scale", "least", "bands"]
    vocabulary = templates.select(
        *scale_cols, explode("wanted").alias("shingle")
    ).distinct()
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    shingles = texts.select(
        *_TEXT_KEY, posexplode(_hash_shingles(col("text"))).alias("word", "shingle")
    )
    last_window = floor(col("word") / col("scale"))
    hits = shingles.join(broadcast(vocabulary), "shingle").withColumn(
        "window", explode(sequence(greatest(last_window - 1, lit(0)), last_window))
    )
    windows = hits.groupBy(*_TEXT_KEY, *scale_cols, "window").agg(
        collect_set(struct("word", "shingle")).alias("hits")
    )
    return windows.filter(size("hits") >= col("least"))


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-containment match, such as another license version."""

    def suppresses(other: Column, match: Column) -> Column:
        start = greatest(other["start_word"], match["start_word"])
        end = least(other["end_word"], match["end_word"])
        return (start < end) & (other["containment"] > match["containment"])

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    miss_chance: float = 1e-3,
) -> DataFrame:
    """Return ``containment``, ``start_word`` and ``end_word`` per ``doc_id`` and ``license`` found.

    ``templates`` holds (license name, text) pairs. A template matches when a window contains at
    least ``min_containment`` of its shingles. The band count is chosen so that the worst-case false
    negative probability is at most ``miss_chance``. Words are runs of letters and digits. Word
    offsets are zero-based and the end is exclusive.

    Texts are scanned in full, regardless of length. For each text and license, the match with the
    highest containment is kept, with ties broken by longest span, then earliest start. Null and
    empty texts have no matches. Duplicate rows are reported once, and a null ``doc_id`` stays null.
    Other columns are ignored, and empty input returns no rows.
    """
    template_table = _build_template_table(
        documents.sparkSession, templates, min_containment, rows_per_band, miss_chance
    )

    def explode_buckets(shingles_col: str) -> Column:
        return explode(_compute_lsh_buckets(col(shingles_col), rows_per_band)).alias(
            "bucket"
        )

    lsh_index = broadcast(template_table.select("template", explode_buckets("wanted")))
    probes = _find_candidate_windows(documents, template_table).select(
        *_TEXT_KEY, "hits", explode_buckets("hits.shingle")
    )
    candidates = (
        probes.join(lsh_index, "bucket")
        .select(*_TEXT_KEY, "hits", "template")
        .distinct()
    )

    shared_shingles = array_intersect("wanted", "hits.shingle")
    hit_positions = F.filter(
        "hits", lambda hit: array_contains("wanted", hit["shingle"])
    )["word"]
    scored = candidates.join(broadcast(template_table), "template").select(
        *_TEXT_KEY,
        "license",
        (size(shared_shingles) / size("wanted")).alias("containment"),
        array_min(hit_positions).cast("long").alias("start_word"),
        (array_max(hit_positions) + SHINGLE_WORDS).cast("long").alias("end_word"),
    )
    match = struct("license", "containment", "start_word", "end_word")
    sort_key = struct(
        -col("containment"), col("start_word") - col("end_word"), "start_word"
    )
    matches = scored.filter(col("containment") >= min_containment)
    best_matches = matches.groupBy(*_TEXT_KEY, "license").agg(
        min_by(match, sort_key).alias("match")
    )
    per_text = best_matches.groupBy(*_TEXT_KEY).agg(
        collect_list("match").alias("found")
    )
    return per_text.select(
        "doc_id", inline(_suppress_overlapping_matches(col("found")))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in the documents, with their containment and word offsets."""
    return find_licenses(read_documents(spark, data_dir))
