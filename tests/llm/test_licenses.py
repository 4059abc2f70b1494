"""Tests for license detection against a brute-force search over all templates and windows."""

import math
import random
import re

import pytest

from playmart.llm.license_texts import TEMPLATES
from playmart.llm.licenses import compute_required_bands, find_licenses, license_matches
from tests.comparing import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)

PHRASES = {
    "General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text: str) -> list[tuple]:
    words = split_words(text)
    return list(zip(words, words[1:], words[2:]))


def max_containment(text: str, template: str) -> float:
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    stride = 2 ** math.ceil(math.log2(1.25 * len(shingles(template))))
    windows = (
        text_shingles[i : i + 2 * stride] for i in range(0, len(text_shingles), stride)
    )
    return max(len(template_shingles.intersection(window)) for window in windows) / len(
        template_shingles
    )


def test_finds_corpus_licenses_without_false_positives(spark, data_dir):
    expected = [
        (row["doc_id"], license_id)
        for row in read_table_rows(data_dir, "documents")
        for phrase, license_id in PHRASES.items()
        if " ".join(split_words(phrase)) in " ".join(split_words(row["text"]))
    ]
    result_df = license_matches(spark, data_dir)
    assert len(expected) > 20
    assert_rows(result_df.select("doc_id", "license"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", get_physical_plan(result_df)
    )


def test_distinguishes_similar_templates_at_any_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)} {text.upper()}\n{generate_text(n, 9)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    expected = [
        (n, license_id, 1.0, n, n + len(split_words(text)))
        for n, (license_id, text) in enumerate(TEMPLATES)
    ]
    assert_rows(find_licenses(documents(spark, rows)), expected)


def test_containment_of_edited_notices_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [
        (f"L{size}", generate_text(size, size, "qrstuvwxyz"))
        for size in (8, 25, 70, 200)
    ]
    rows = []
    for n in range(150):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 10)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = ["edit"]
        rows.append(
            (n, f"{generate_text(n, rng.randrange(600))} {' '.join(words)} the end")
        )
    scores = [
        (doc_id, license_id, max_containment(text, template))
        for doc_id, text in rows
        for license_id, template in templates
    ]
    result_df = find_licenses(documents(spark, rows), templates).select(
        "doc_id", "license", "containment"
    )
    assert_rows(result_df, [row for row in scores if row[2] >= 0.8])
    assert (
        sum(0.8 <= row[2] < 1 for row in scores)
        > 20
        < sum(0.5 < row[2] < 0.8 for row in scores)
    )


def test_handles_edge_case_rows(spark):
    notice = "under the MIT License"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        *[(20, f"{notice}, or {notice} or CC BY 4.0")] * 2,
        (21, f"{generate_text(1, 100_000)} {notice}"),
        (22, f"under the MIT {generate_text(2, 50)} the MIT License"),
    ]
    result_df = find_licenses(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (None, "MIT", 0),
        (20, "MIT", 0),
        (20, "CC-BY-4.0", 10),
        (21, "MIT", 100_000),
    ]
    assert_rows(result_df.select("doc_id", "license", "start_word"), expected)
    assert collect_rows(find_licenses(documents(spark, []))) == []


def test_computes_minimum_bands_for_target_collision_probability():
    bands = compute_required_bands(0.2, rows=2, miss_chance=1e-3)
    assert (1 - 0.2**2) ** bands <= 1e-3 < (1 - 0.2**2) ** (bands - 1)


@pytest.mark.parametrize(
    "templates", [[], [("short", "two words")], [("huge", "word " * 300_000)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), templates)
