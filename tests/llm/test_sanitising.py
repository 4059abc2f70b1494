"""Tests for PII redaction against a Python reference. Names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from playmart.llm import sanitising
from playmart.llm.identifiers import IDENTIFIER_TYPES, build_named_entity_type
from playmart.llm.sanitising import personal_data_report, sanitise
from tests.comparing import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_identifier_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(texts: list[str]) -> dict[str, list[tuple]]:
    """Compute the spans to redact in each text by counting all entity-term co-occurrences."""
    entities, words = {}, {}
    for text in set(texts):
        masked_chars = list(text)
        for _, start, end in find_identifier_spans(text):
            masked_chars[start:end] = " " * (end - start)
        entities[text] = {
            (kind, text[start:end].lower())
            for kind, start, end in find_identifier_spans(text)
        }
        words[text] = list(re.finditer(r"[^\W_]+", "".join(masked_chars)))
    terms = {text: {word[0].lower() for word in words[text]} for text in words}
    doc_freq = Counter(item for text in texts for item in entities[text] | terms[text])
    joint_freq = Counter(
        (e, t) for text in texts for e in entities[text] for t in terms[text]
    )
    support = Counter(
        (e, t) for text in words for e in entities[text] for t in terms[text]
    )

    def discloses_entity(term: str, entity: tuple) -> bool:
        pmi = math.log(
            len(texts) * joint_freq[entity, term] / (doc_freq[entity] * doc_freq[term])
        )
        has_evidence = support[entity, term] >= 3 or term in re.findall(
            r"[^\W_]+", entity[1]
        )
        return has_evidence and pmi > 0.9 * math.log(len(texts) / doc_freq[entity])

    def find_term_spans(text: str) -> list[tuple]:
        disclosing_words = (
            word
            for word in words[text]
            if any(discloses_entity(word[0].lower(), e) for e in entities[text])
        )
        return [("term", *word.span()) for word in disclosing_words]

    return {
        text: sorted(
            find_identifier_spans(text) + find_term_spans(text),
            key=lambda span: span[1],
        )
        for text in words
    }


def check_report(spark, data_dir: str) -> None:
    rows = [
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(data_dir, "documents")
    ]
    spans_by_text = brute_force_spans([text for _, text in rows])

    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        kind_counts = Counter(span[0] for span in spans_by_text[text])
        encoded_spans = serialize_spans(find_identifier_spans(text)).encode()
        return (
            doc_id,
            *(kind_counts[kind] for kind in PATTERNS),
            hashlib.sha256(encoded_spans).hexdigest(),
            serialize_spans(spans_by_text[text]),
        )

    result_df = personal_data_report(spark, data_dir)
    assert_rows(result_df, [build_expected_row(*row) for row in rows])
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", get_physical_plan(result_df)
    )


def test_report_matches_brute_force(spark, data_dir):
    check_report(spark, data_dir)


def test_report_handles_random_fragments_and_entity_skew(spark, tmp_path, at_scale):
    rng = random.Random(0)
    fragments = [
        *" .-@+()_a1😀",
        "b@c.example",
        "10.0.0.1",
        "256",
        "4111 1111 1111 1111",
        "+1 555 0100 12",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        f"zorb{n % 7} of z{n % 7}@mail.example, {generate_text(n, 5)}"
        for n in range(18)
    ] * 2
    documents(spark, enumerate([None, *texts])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    check_report(spark, str(tmp_path))


def test_report_handles_varied_name_cooccurrence_and_email_frequency(
    spark, tmp_path, at_scale
):
    rng, texts = random.Random(1), []
    for i in range(900):
        person_ids = {int(40 ** rng.random()) for _ in range(rng.randrange(3))}
        names = [f"name{n}" for n in person_ids if rng.random() < 0.8]
        noise_names = [f"name{rng.randrange(40)}"] * (rng.random() < 0.3)
        text = " ".join(
            [
                f"note{i}",
                *names,
                *noise_names,
                *(f"p{n}@mail.example" for n in person_ids),
            ]
        )
        texts += [text] * rng.choice([1, 1, 1, 4])
    redacted_terms = {
        t[start:end]
        for t, spans in brute_force_spans(texts).items()
        for kind, start, end in spans
        if kind == "term"
    }
    assert 10 < len(redacted_terms) < 35
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    check_report(spark, str(tmp_path))


def test_pairs_only_candidate_terms_in_long_texts_with_many_addresses(
    spark, monkeypatch
):
    materialized_dfs = {}

    def record_materialize(df, label, original_materialize=sanitising.materialize):
        materialized_dfs[label] = original_materialize(df, label)
        return materialized_dfs[label]

    monkeypatch.setattr(sanitising, "materialize", record_materialize)
    rng = random.Random(0)
    common_text = generate_text(0, 1000)
    addresses = [f"10.0.0.{n}" for n in range(200)]
    ip_lists = [", ".join(rng.sample(addresses, 100)) for _ in range(20)]
    logs = [
        f"{common_text} {generate_text(n, 500)} {ip_list}"
        for n, ip_list in enumerate(ip_lists, 1)
    ]
    texts_with_name = [f"Quorrel 10.1.1.1 {word}" for word in common_text.split()[:3]]
    result_df = sanitise(
        documents(spark, enumerate([*[common_text] * 60, *logs, *texts_with_name]))
    )
    assert result_df.where("exists(spans, span -> span.kind = 'term')").count() == 3
    assert {
        term for (term,) in collect_rows(materialized_dfs["pairs"].select("term"))
    } == {"quorrel", "q*"}


def test_generalizes_or_removes_disclosing_terms_and_preserves_clean_texts(spark):
    clean_texts = [f"very plain note {n}, write to us" for n in range(60)] + [
        "Velmor is also a town"
    ]
    pii_texts = [
        f"{prefix} Velmor Quist, write to vq@mail.example"
        for prefix in ("very", "plain", "note")
    ]
    duplicate_texts = ["Only Xanthe has x@mail.example"] * 5
    result_df = sanitise(
        documents(spark, enumerate(clean_texts + pii_texts + duplicate_texts))
    )
    redacted_texts = [
        f"{prefix} V* [REMOVED], write to [EMAIL]"
        for prefix in ("very", "plain", "note")
    ]
    expected = clean_texts + redacted_texts + ["Only Xanthe has [EMAIL]"] * 5
    assert_rows(result_df.select("doc_id", "sanitised"), enumerate(expected))


def test_redacts_rare_name_contained_in_email_below_min_support(spark):
    clean_texts = [f"quite a plain mail from Ann, number {n}" for n in range(60)]
    pii_text = "Ann Quorrel of Zenth gets mail at ann.quorrel@mail.example"
    result_df = sanitise(documents(spark, enumerate([*clean_texts, pii_text])))
    expected = [*clean_texts, "Ann Q* of Zenth gets mail at [EMAIL]"]
    assert_rows(result_df.select("doc_id", "sanitised"), enumerate(expected))


def test_redacts_named_entities_and_their_disclosing_terms(spark):
    ailment_type = build_named_entity_type(
        "ailment", ["grey", "grey pöx", "type (b)", " "]
    )
    clean_texts = [f"we take note {n} of a greyhound for now" for n in range(60)]
    expected_by_text = {
        **{text: text for text in [*clean_texts, None]},
        "we take Zorvex for Grey PÖX": "we take [REMOVED] for [AILMENT]",
        "for grey\n pöx take zorvex": "for [AILMENT] take [REMOVED]",
        "grey pöx: Zorvex now": "[AILMENT]: [REMOVED] now",
        "note of TYPE (B) for x@mail.example": "note of [AILMENT] for [EMAIL]",
    }
    result_df = sanitise(
        documents(spark, enumerate(expected_by_text)),
        kinds=[*IDENTIFIER_TYPES, ailment_type],
    )
    assert_rows(
        result_df.select("doc_id", "sanitised"), enumerate(expected_by_text.values())
    )


@pytest.mark.parametrize(
    "setting", [{"max_disclosure": 0}, {"min_support": 0}, {"kinds": []}]
)
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        sanitise(documents(spark, []), **setting)


def test_handles_edge_case_rows(spark):
    addresses = [f"10.0.{n // 250}.{n % 250}" for n in range(20_000)]
    expected_by_text = {
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, "a" * 300_000 + "@", "1 " * 100_000]
        },
        "﻿😀 1.2.3.4﻿é": "﻿😀 [IP]﻿é",
        "1.2.3.4@mail.example!": "[EMAIL]!",
        "x@a" + ".b" * 50_000: "[EMAIL]",
        " é ".join(addresses): " é ".join(["[IP]"] * 20_000),
    }
    rows = [(None, text) for text in expected_by_text] + [
        (1, "1.2.3.4@mail.example!")
    ] * 2
    corpus_df = with_conflicting_columns(documents(spark, rows))
    result_df = sanitise(corpus_df)
    assert sorted(result_df.columns) == sorted(corpus_df.columns)
    assert_rows(
        result_df.select("doc_id", "sanitised", "row"),
        [(doc_id, expected_by_text[text], "extra") for doc_id, text in rows],
    )


def test_handles_empty_corpus(spark):
    assert collect_rows(sanitise(documents(spark, []))) == []
