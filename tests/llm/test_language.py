"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playmart.llm import language
from playmart.llm.language import (
    LanguageModel,
    NgramHasher,
    fit_language_model,
    identify_languages,
    is_held_out,
    filter_by_language,
    language_predictions,
)
from playmart.llm.tables import read_documents
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for n in range(40)
        for lang in ALPHABETS
    ]
    unusable_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *rows[:1] * 200,
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + unusable_rows)), 90, 30
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = collect_rows(language_predictions(spark, data_dir))
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(predictions) == len(labels) and 0.15 < len(correct) / len(labels) < 0.25
    assert np.mean(correct) >= 0.97
    assert all(0 <= score <= 1 for *_, score in predictions)

    corrupted_columns = {
        "lang": when(is_held_out(), "xx").otherwise(col("lang")),
        "source": lit("x"),
    }
    corpus_df = (
        read_documents(spark, data_dir).withColumns(corrupted_columns).repartition(5)
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(language_predictions(spark, str(tmp_path)), predictions)


def test_kernel_counts_shared_ngrams_across_chunks(monkeypatch):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    hasher = NgramHasher(longest=3, bits=24)
    texts = ["Banana bread", "bandana", "é", "bread " * 9]
    ngram_sets = [
        {
            f" {text.lower()} "[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(
        hasher.kernel(texts, [hasher.present(text) for text in texts]), expected
    )


def test_handles_edge_case_rows(spark, model):
    padded_text = "0 " * 700_000 + generate_text(1, 50, ALPHABETS["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² !"),
        (None, "abcd dcba"),
        (5, "lkji"),
        (5, "lkji"),
        (6, padded_text),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    result_df = identify_languages(corpus_df, model).select(
        "doc_id", "lang_pred", col("score") > 0
    )
    identified_rows = [
        (None, "aa", True),
        (5, "bb", True),
        (5, "bb", True),
        (6, "cc", True),
    ]
    assert_rows(
        result_df, [*((doc_id, "und", False) for doc_id in (1, 2, 3)), *identified_rows]
    )

    filtered_df = filter_by_language(corpus_df, model, languages=["aa", "bb"])
    assert filtered_df.dtypes == corpus_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(None, "extra"), (5, "extra"), (5, "extra")],
    )


def test_filters_out_mixed_language_text(spark, model):
    parts = [generate_text(7, 30, alphabet) for alphabet in ALPHABETS.values()]
    corpus_df = documents(spark, [(1, " ".join(parts)), (2, parts[0])])
    assert_rows(filter_by_language(corpus_df, model).select("doc_id"), [(2,)])


def test_predicts_first_language_on_tie():
    langs, scores = LanguageModel(
        NgramHasher(bits=4), ("aa", "bb"), np.ones((2, 16))
    ).predict(["x"])
    assert (langs[0], scores[0]) == ("aa", 0.5)


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, "42", "en")]])
def test_handles_no_usable_training_data(spark, rows):
    corpus_df = documents(spark, rows)
    empty_model = fit_language_model(corpus_df)
    result_df = identify_languages(corpus_df, empty_model).select("lang_pred", "score")
    assert_rows(result_df, [("und", 0.0)] * len(rows))
    assert_rows(
        filter_by_language(corpus_df, empty_model).select("doc_id", "text"), rows[:1]
    )
