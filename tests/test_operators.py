"""Test that skew-safe operators match their standard equivalents and distribute hot keys."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, struct

from playmart.functions.times import DAY_MS, HOUR_MS, month_parts
from playmart.operators import joins, scans, unseen
from playmart.operators.dedup import first_per_key, last_per_key
from playmart.operators.intervals import with_chain_start, with_first_conflict
from playmart.operators.periods import get_affected_period
from playmart.operators.ranking import number_rows, top_overall, top_per_group
from playmart.session import default_settings
from playmart.sources.scratch import materialize
from tests.comparing import assert_rows, get_physical_plan, collect_rows
from tests.samples import MONDAY_MS, make_dataframe


def make_skewed_rows() -> list[tuple]:
    """Generate (key, step, value) rows with unique steps and about half the rows on one key."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + list("abcdef")
    values = [None, None, 1, 2, 3]
    return [
        (rng.choice(keys), step, rng.choice(values))
        for step in rng.sample(range(900), 300)
    ]


ROWS = make_skewed_rows()
GROUPS = [list(group) for _, group in groupby(sorted(ROWS), lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, "key string, step int, value int", ROWS)


def test_first_and_last_per_key_preserve_all_columns(rows):
    assert_rows(first_per_key(rows, ["key"], ["step"]), [group[0] for group in GROUPS])
    assert_rows(last_per_key(rows, ["key"], ["step"]), [group[-1] for group in GROUPS])


def test_deduplication_treats_null_keys_as_equal(rows):
    assert first_per_key(rows, ["value"], ["step"]).count() == 4


def test_applies_window_group_limit_before_shuffle(rows):
    for result in first_per_key(rows, ["key"], ["step"]), top_per_group(
        rows, ["key"], ["step"], 9
    ):
        before_shuffle = get_physical_plan(result).split("Exchange")[-1]
        assert "WindowGroupLimit" in before_shuffle


def test_top_n_per_group_and_overall(rows):
    expected = [
        (*row, rank) for group in GROUPS for rank, row in enumerate(group[:3], 1)
    ]
    assert_rows(top_per_group(rows, ["key"], ["step"], 3), expected)
    top_rows = sorted(ROWS, key=lambda row: row[1])[:4]
    assert_rows(
        top_overall(rows, ["step"], 4), [(*row, n) for n, row in enumerate(top_rows, 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, at_scale, how):
    lookup = make_dataframe(
        spark, "value long, name string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    salted = joins.lookup_join(rows, lookup, ["value"], how)
    assert joins.SALT in get_physical_plan(salted)
    assert_rows(salted, collect_rows(rows.join(lookup, "value", how)))


def test_distributes_duplicate_rows_across_salts(spark, at_scale):
    duplicates = spark.range(0, 800, numPartitions=16).select(lit("hot").alias("key"))
    rows_per_salt = Counter(collect_rows(joins.with_salt(duplicates, ["key"])))
    assert max(rows_per_salt.values()) <= 800 / 4


def test_skips_salting_only_when_lookup_fits_broadcast_threshold(spark, rows):
    lookup = materialize(make_dataframe(spark, "key string", [("hot",)]), "lookup")
    assert joins.SALT not in get_physical_plan(joins.lookup_join(rows, lookup, ["key"]))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert joins.SALT in get_physical_plan(joins.lookup_join(rows, lookup, ["key"]))


def test_rows_are_numbered_without_gaps(rows, at_scale):
    expected_overall = [(*row, number) for number, row in enumerate(sorted(ROWS), 5)]
    assert_rows(number_rows(rows, ["key", "step"], "number", start=5), expected_overall)
    expected_descending = [
        (*row, number) for group in GROUPS for number, row in enumerate(reversed(group))
    ]
    assert_rows(
        number_rows(rows, [desc("step")], "number", group=["key"]), expected_descending
    )


@pytest.mark.parametrize(
    "hot_above", [1, 100, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_scans_cross_block_boundaries(rows, at_scale, monkeypatch, hot_above):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", hot_above)
    scanned = scans.scan_groups(
        rows,
        ["key"],
        ["step"],
        previous=scans.lag("value"),
        following=scans.lead("value"),
        position=scans.position(),
        total=scans.exclusive_running_sum("value"),
        known=scans.forward_fill("value"),
    )
    expected = []
    for group in GROUPS:
        values = [row[2] for row in group]
        window_results = zip(
            [None, *values],
            [*values[1:], None],
            range(1, len(group) + 1),
            accumulate((value or 0 for value in values), initial=0),
            accumulate(values, lambda acc, value: value or acc),
        )
        expected += [row + result for row, result in zip(group, window_results)]
    assert_rows(scanned, expected)


def test_stored_null_key_filters_out_only_null_keys(spark, rows, at_scale):
    stored = make_dataframe(spark, "value int", [(None,), (2,), (2,)])
    new_rows = sorted((row for row in ROWS if row[2] in (1, 3)), key=lambda row: row[1])
    assert_rows(unseen.filter_new_rows(rows, stored, ["value"]), new_rows)
    first_by_key = {row[2]: row for row in reversed(new_rows)}
    assert_rows(
        unseen.deduplicate_new_rows(rows, stored, ["value"], ["step"]),
        first_by_key.values(),
    )


def test_filter_new_rows_supports_aqe_skew_join(spark, at_scale):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "greatest(id, 9999) AS key", "hash(id)"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, low_skew_thresholds):
        new_rows = unseen.filter_new_rows(df, spark.range(19_999).toDF("key"), ["key"])
        assert [row.key for row in new_rows.collect()] == [19_999]
    assert "skew=true" in get_physical_plan(new_rows)


def test_skips_join_for_arrivals_above_high_water_mark(spark, at_scale):
    stored = materialize(spark.range(100), "stored")
    incoming = spark.range(100, 110)
    assert unseen.filter_new_arrivals(incoming, stored, "id") is incoming
    assert_rows(
        unseen.filter_new_arrivals(spark.range(90, 110), stored, "id"), incoming
    )
    assert_rows(unseen.filter_new_arrivals(spark.range(0), stored, "id"), [])


def test_affected_period_skips_empty_months_between_rows(spark):
    december = MONDAY_MS + 27 * DAY_MS
    february = december + 70 * DAY_MS
    period = get_affected_period(
        make_dataframe(spark, "ts long", [(december,), (february,), (None,)]), HOUR_MS
    )
    inside = [(december - HOUR_MS,), (february + HOUR_MS,)]
    outside = [
        (december - HOUR_MS - 1,),
        (december + 40 * DAY_MS,),
        (february + HOUR_MS + 1,),
    ]
    df = make_dataframe(spark, "ts long", inside + outside).withColumns(
        month_parts("ts")
    )
    assert_rows(df.filter(period.covers("ts")).select("ts"), inside)
    assert df.filter(get_affected_period(df.limit(0)).in_months()).isEmpty()


def test_affected_period_preserves_largest_gaps_when_merging_ranges(spark):
    days = [*range(0, 40), *range(45, 60)]
    period = get_affected_period(
        make_dataframe(spark, "ts long", [(MONDAY_MS + n * DAY_MS,) for n in days])
    )
    df = spark.range(-5, 70).withColumn("ts", MONDAY_MS + col("id") * DAY_MS)
    covered = df.withColumns(month_parts("ts")).filter(period.covers("ts"))
    assert len(period.ranges) == 16
    assert_rows(covered.select("id"), [(day,) for day in days])


def test_first_conflict_matches_pairwise_comparison(spark, at_scale):
    rng = random.Random(2)
    intervals = []
    for interval_id in range(250):
        start = rng.randrange(900)
        end = start + rng.choice([0, 1, 2, 5, 60])
        intervals.append(
            (rng.choice("uuuvw"), interval_id, rng.choice("pppppqr"), start, end)
        )
    expected = []
    for user, interval_id, location, start, end in intervals:
        candidates = (
            other for other in intervals if other[0] == user and other[2] != location
        )
        overlap_starts = (
            max(start, c[3]) for c in candidates if max(start, c[3]) <= min(end, c[4])
        )
        expected.append(
            (user, interval_id, location, start, end, min(overlap_starts, default=None))
        )
    df = make_dataframe(
        spark, "user string, id int, place string, started long, ended long", intervals
    )
    assert_rows(with_first_conflict(df, "user", "id", "place"), expected)


def test_nested_intervals_do_not_break_chain(spark):
    intervals = [("u", 0, 50), ("u", 5, 6), ("u", 60, 60), ("u", 71, 80), ("v", 55, 55)]
    chained = with_chain_start(
        make_dataframe(spark, "u string, started int, ended int", intervals), ["u"], 10
    )
    assert_rows(
        chained,
        [(*interval, start) for interval, start in zip(intervals, [0, 0, 0, 71, 55])],
    )


def test_salted_join_supports_struct_key_with_non_nullable_field(spark, at_scale):
    df = spark.range(20).select(struct(lit("hot").alias("name")).alias("key"), "id")
    lookup = spark.createDataFrame(
        [(("hot",), 7)], "key struct<name: string>, found int"
    )
    joined = joins.lookup_join(df, lookup, ["key"])
    assert_rows(joined.select("id", "found"), [(n, 7) for n in range(20)])
