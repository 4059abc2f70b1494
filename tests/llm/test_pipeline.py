"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from playmart.llm.near_duplicates import near_duplicate_classes
from playmart.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_applies_its_transformation(spark):
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop"}
    clean_rows = [
        (n, generate_text(n, 40, alphabets[lang]), lang, f"source{n % 3}", 0)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    dirty_rows = [
        (100, "12 34", "aa", "source0", 0),
        (101, f"{clean_rows[0][1]} abc", "aa", "source0", 0),
        (
            102,
            f"{generate_text(102, 40, 'abcdefgh')} ab@cd.example",
            None,
            "source0",
            0,
        ),
    ]
    corpus_df = documents(spark, clean_rows + dirty_rows)
    results = {}
    for name, stage in STAGES:
        corpus_df = materialize(stage(spark, corpus_df, ""), name)
        results[name] = sorted(collect_rows(corpus_df))

    assert results["language"] == clean_rows + dirty_rows[1:]
    assert results["near_duplicates"] == clean_rows + dirty_rows[2:]
    redacted = dirty_rows[2][1].replace("ab@cd.example", "[EMAIL]")
    assert results["personal_data"] == [
        *clean_rows,
        (102, redacted, None, "source0", len(redacted)),
    ]
    assert set(results["mixing"]) <= set(results["personal_data"])
    source_counts = Counter(row[3] for row in results["mixing"])
    assert (
        source_counts["source0"] == 42
        and abs(source_counts["source2"] - 2 * source_counts["source1"]) <= 2
    )
    packed_counts = Counter(
        doc_id for doc_id, start, *_ in results["packing"] if start == 0
    )
    assert packed_counts == Counter(row[0] for row in results["mixing"])


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(STAGES)[name]
    duplicate_rows = [(20, "same row", "en", "a")] * 2
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *duplicate_rows,
        (21, generate_text(0, 30_000), "en", "b"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, corpus_df, "")
    assert name == "packing" or result_df.dtypes == corpus_df.dtypes

    doc_starts_df = result_df.filter("start = 0") if name == "packing" else result_df
    output_counts = Counter(row[0] for row in collect_rows(doc_starts_df))
    input_counts = Counter(row[0] for row in rows)
    blank_counts = Counter([0, 1, 2])
    if name == "mixing":
        assert (
            output_counts.keys() == (input_counts - blank_counts).keys()
            and output_counts[20] == 4
        )
    else:
        dropped_by_stage = {
            "language": blank_counts,
            "near_duplicates": Counter([None, 20]),
        }
        assert output_counts == input_counts - dropped_by_stage.get(name, Counter())
    assert collect_rows(stage(spark, corpus_df.limit(0), "")) == []


def test_pipeline_output_excludes_near_duplicates(spark, data_dir):
    packed_ids = {row[0] for row in collect_rows(run(spark, data_dir))}
    deduplicated_ids = {
        row[0]
        for row in collect_rows(near_duplicate_classes(spark, data_dir).filter("kept"))
    }
    assert packed_ids <= deduplicated_ids and len(packed_ids) > 0.8 * len(
        deduplicated_ids
    )
