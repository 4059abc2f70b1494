"""Tests that source mix targets match reference SQL and that fair-queue sampling meets them."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playmart.llm.mixing import (
    TRAINING_MIX_CONFIG,
    MixConfig,
    mix_in_order,
    mix_sources,
    named_weights,
    plan_mix,
    source_mix,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    group_rows,
    get_physical_plan,
    collect_rows,
    sql_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SOURCES = ["hot", "hot", "hot", "B", "a", "é", "", None]
ROWS = [
    *((n, generate_text(n, 5 + n % 40), None, SOURCES[n % 8]) for n in range(400)),
    *((500 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (600, generate_text(0, 20_000), None, "long"),
    (601, None, None, "wordless"),
]


def assert_near_targets(rows: list[dict]) -> None:
    for source_rows in group_rows(rows, "source").values():
        max_size = max(row["size"] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max_size
        )
        epochs = {row["taken"] / row["size"] for row in source_rows if row["size"]}
        assert epochs <= {0, 1} or epochs <= {1, 2}
    sizes = [row["size"] for row in rows]
    assert abs(sum(row["taken"] for row in rows) - 1.5 * sum(sizes)) <= max(sizes) / 2


def check_query(spark, data_dir: str) -> None:
    result_df = source_mix(spark, data_dir)
    sql = sql_path(source_mix, "source_mix_targets").read_text()
    assert_matches_sql(result_df.drop("taken", "source"), sql, data_dir)
    assert_near_targets(result_df.toArrow().to_pylist())
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result_df))


def test_source_mix_meets_targets(spark, data_dir):
    check_query(spark, data_dir)


def test_handles_edge_case_rows_and_source_skew(spark, tmp_path, at_scale):
    with_conflicting_columns(documents(spark, ROWS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    check_query(spark, str(tmp_path))


@pytest.mark.parametrize(
    "mix, added", [(mix_sources, []), (mix_in_order, ["mix_offset"])]
)
def test_mix_matches_planned_copies_regardless_of_partitioning(spark, mix, added):
    rows = [*ROWS, ROWS[3], ROWS[3], (None, "no id", None, "a")]
    planned_copies = Counter()
    for doc_id, *_, copies in collect_rows(
        plan_mix(documents(spark, rows), TRAINING_MIX_CONFIG)
    ):
        planned_copies[doc_id] += copies
    corpus_df = with_conflicting_columns(documents(spark, reversed(rows), partitions=7))
    mixed_df = mix(corpus_df, TRAINING_MIX_CONFIG)
    assert mixed_df.dtypes == corpus_df.dtypes + [(name, "bigint") for name in added]
    assert Counter(row[0] for row in collect_rows(mixed_df)) == planned_copies


def test_every_prefix_of_ordered_mix_respects_weights(spark, at_scale):
    weights = {"a": 3, None: 1}
    rows = [
        (n, generate_text(n, 1 + n % 9), None, "a" if n % 3 else None)
        for n in range(300)
    ]
    config = MixConfig(named_weights(weights), budget_share=1.2, max_epochs=2)
    corpus_df = documents(spark, rows).withColumn("mix_offset", lit("extra"))
    mixed_rows = mix_in_order(corpus_df, config).collect()

    word_counts = Counter()
    for row in mixed_rows:
        assert row.mix_offset == word_counts.total()
        word_counts[row.source] += len(row.text.split())
        assert (
            abs(word_counts["a"] / weights["a"] - word_counts[None] / weights[None])
            <= 9
        )
    source_a_ids = [row.doc_id for row in mixed_rows if row.source == "a"]
    assert len(set(source_a_ids[:200])) == 200 < len(source_a_ids)
    assert collect_rows(mix_in_order(corpus_df.limit(0), config)) == []


def test_redistributes_small_source_shortfall_by_weight(spark):
    sources = ["small"] * 5 + ["big"] * 100 + [None] * 100 + ["unnamed"] * 35
    corpus_df = documents(
        spark, [(n, "same size", None, source) for n, source in enumerate(sources)]
    )
    config = MixConfig(
        named_weights({"small": 5, "big": 2, None: 1}), budget_share=0.5, max_epochs=3
    )
    plan_df = plan_mix(corpus_df, config, size=lit(1))
    assert_rows(
        plan_df.groupBy("source", "target").agg(F.sum("copies")),
        [("small", 15.0, 15), ("big", 70.0, 70), (None, 35.0, 35), ("unnamed", 0.0, 0)],
    )


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    config = MixConfig(named_weights({"a": 1, "b": 9}), budget_share=5, max_epochs=2)
    plan_df = plan_mix(
        documents(spark, [(1, "x y", None, "a"), (2, "z", None, "b")]), config
    )
    assert_rows(
        plan_df.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 2.0, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_plans_no_copies_for_empty_or_blank_corpus(spark, rows):
    plan_df = plan_mix(documents(spark, rows), TRAINING_MIX_CONFIG)
    assert_rows(plan_df, [(doc_id, None, 0, 0, 0.0, 0) for doc_id, _ in rows])
