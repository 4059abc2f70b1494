"""Exact edit-distance join using segment filtering (Li et al., 2011).

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged and near its
original position. Only strings that share such a segment are compared, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, levenshtein, xxhash64

from playmart.operators.joins import lookup_join


def _signature(text_col: str, length: Column, num_segments: int) -> Column:
    """Hash segment ``_segment`` of ``text_col``, offset by ``_shift``.

    Segment boundaries are computed for a string of the given ``length``.
    """
    start, end = (
        floor(length * (col("_segment") + n) / num_segments).cast("int") for n in (0, 1)
    )
    substring = col(text_col).substr(start + col("_shift") + 1, end - start)
    return xxhash64(length, "_segment", substring).alias("_signature")


def _explode_placements(
    df: DataFrame, placements: list[tuple[int, int, int]]
) -> DataFrame:
    structs_sql = ", ".join(f"struct{placement}" for placement in placements)
    return df.selectExpr(
        "*", f"inline(array({structs_sql})) AS (_growth, _segment, _shift)"
    )


def edit_distance_join(
    probes: DataFrame, lookup: DataFrame, group: Sequence[str], max_edits: int
) -> DataFrame:
    """Join rows in the same group whose ``probe`` and ``text`` are at most ``max_edits`` apart.

    An edit inserts, deletes or replaces one code point (Levenshtein distance). The result is
    deduplicated and has the columns of both sides plus ``edits``.
    """
    num_segments = max_edits + 1
    # At least one unchanged segment has no more edits than segments on each side of it.
    placements = [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    lookup_signatures = _explode_placements(
        lookup, [(0, segment, 0) for segment in range(num_segments)]
    ).select(*lookup.columns, _signature("text", F.length("text"), num_segments))
    probe_signatures = _explode_placements(probes, placements).select(
        *probes.columns,
        _signature("probe", F.length("probe") - col("_growth"), num_segments),
    )
    candidates = lookup_join(
        probe_signatures, lookup_signatures, [*group, "_signature"]
    ).drop("_signature")
    distances = candidates.withColumn("edits", levenshtein("probe", "text", max_edits))
    return distances.filter(col("edits") >= 0).distinct()
