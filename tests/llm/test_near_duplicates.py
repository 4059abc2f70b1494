"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from playmart.llm import near_duplicates
from playmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_classes,
)
from playmart.llm.shingles import MinHash
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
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


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= 75 * len(
            left_set | right_set
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by editing a few words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 90).split()]
    for n in range(count):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"edit{n}"
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_near_duplicate_classes_match_sql(spark, data_dir):
    sql = sql_path(near_duplicate_classes).read_text()
    assert_matches_sql(near_duplicate_classes(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("block_bytes", [30_000, 8 << 20])
def test_skewed_groups_match_brute_force_at_any_block_size(
    spark, at_scale, block_bytes
):
    passage = generate_text(9, 60)
    texts = [
        *generate_near_duplicates(1, 300),
        *generate_near_duplicates(2, 20),
        *[generate_text(3, 50)] * 100,
        *(f"{passage} {generate_text(100 + n, 4 + n % 20)}" for n in range(80)),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -100))
    corpus_df = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        find_near_duplicates(corpus_df, block_bytes=block_bytes),
        brute_force_duplicate_groups(rows),
    )


@pytest.fixture
def cell_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of rows assigned to each comparison task in each pass."""
    sizes_by_pass = []

    def record_cell_sizes(cells_df, minhash, original_links=near_duplicates._links):
        sizes_by_pass.append(
            [size for _, size in collect_rows(cells_df.groupBy("cell").count())]
        )
        return original_links(cells_df, minhash)

    monkeypatch.setattr(near_duplicates, "_links", record_cell_sizes)
    return sizes_by_pass


def test_texts_sharing_only_a_passage_skip_second_pass(spark, cell_sizes):
    passage = generate_text(-1, 120)
    rows = [(n, f"{passage} {generate_text(n + 2, 25 + n % 30)}") for n in range(600)]
    result_df = find_near_duplicates(documents(spark, rows), block_bytes=50_000)
    assert result_df.filter("doc_id = component_id").count() == 600
    assert 600 <= sum(cell_sizes[0]) < 700 and cell_sizes[1] == []


def test_deduplicates_identical_rows_before_comparison(spark, cell_sizes):
    text = generate_text(1, 60)
    result_df = find_near_duplicates(
        documents(spark, [*[(1, text)] * 3000, (2, f"{text} more")])
    )
    assert_rows(
        result_df.groupBy("doc_id", "component_id").count(), [(1, 1, 3000), (2, 1, 1)]
    )
    assert cell_sizes == [[2]]


def test_handles_threshold_boundary_letter_case_and_text_length(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A  b\tc\nd e f g h"),
        (3, "k l m n o p"),
        (4, "k l m n o p q"),
        (5, "Two Words"),
        (6, "two words"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (11, f"{long_text} {generate_text(2, 19_000)}"),
        (12, f"{long_text} {generate_text(3, 21_000)}"),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert_rows(result_df, brute_force_duplicate_groups(rows))
    assert {
        doc_id: component_id
        for doc_id, _, component_id in collect_rows(result_df)
        if doc_id != component_id
    } == {2: 1, 6: 5, 11: 10}


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "x"),
        (3, "x"),
        (3, "x"),
        (4, "x"),
        (4, "y"),
        (5, "y"),
        (6, None),
        (7, None),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    expected = [(None, None), (3, 3), (3, 3), (4, 3), (4, 3), (5, 3), (6, 6), (7, 7)]
    assert_rows(find_near_duplicates(corpus_df).drop("n_shingles"), expected)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(3, "x"), (6, None), (7, None)]
    )


def test_deduplication_avoids_sort_when_ids_are_unique(spark, at_scale):
    rows = list(enumerate(generate_near_duplicates(4, 40)))
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert "Sort" not in get_physical_plan(deduplicated_df)
    assert_rows(
        deduplicated_df.select("doc_id"),
        {(component_id,) for _, _, component_id in brute_force_duplicate_groups(rows)},
    )


def test_handles_empty_corpus(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(), []
    for seed in range(200):
        text = generate_text(seed, 79)
        pair = pa.array([text, f"{text} {generate_text(-seed - 1000, 25)}"])
        left, right = minhash.signatures(list(minhash.shingle_sets(pair)))
        estimates.append((left == right).mean())
    assert sum(estimates) / len(estimates) == pytest.approx(0.75, abs=0.01)
    assert 0.62 < min(estimates) and max(estimates) < 0.88
