"""Tests for token counting and sequence packing, compared with tokenizing the full text."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from playmart.llm import packing, tokens
from playmart.llm.encoders import IDS_FORMAT, load_encoder_factory
from playmart.llm.packing import (
    BestFitPacker,
    Piece,
    explode_pieces,
    pack_sequences,
    packed_pieces,
)
from playmart.llm.tokens import TokenCache, count_tokens, encode_texts, token_counts
from tests.comparing import assert_rows, group_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (20, "twice"),
    (20, "twice"),
    (21, generate_text(1, 30_000)),
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name: str = TOKENIZER_FILES[0]):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_corpus_token_counts_match_tokenizer_without_shuffle(spark, data_dir):
    encode = load_encoder()
    result_df = token_counts(spark, data_dir)
    doc_counts = [
        (row["doc_id"], row["text"], len(encode(row["text"])))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        result_df,
        [
            (doc_id, len(text.encode()), count, count > 2048)
            for doc_id, text, count in doc_counts
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_edge_case_rows_when_cache_tiers_overflow(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "TABLE_ENTRIES", 20)
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 5)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        get_tokenizer_path(name),
    )
    encode = load_encoder(name)
    expected = [(doc_id, len(encode(text)), "extra") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(counts_df.select("doc_id", "n_tokens", "size"), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cached_encoding_matches_tokenizer_for_arbitrary_text(name):
    encoder = load_encoder_factory(get_tokenizer_path(name))(IDS_FORMAT)
    encode = load_encoder(name)
    keys = [" the", "the", " a"]
    cache = TokenCache(encoder, pa.table({"key": keys, "entry": encoder.encode(keys)}))
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　́'sΣİ1.<é",
        "  ",
        "the",
        "a",
        "<|endoftext|>",
    ]
    fragment_strategy = strategies.sampled_from(
        [*fragments, "▁", "<s>"]
    ) | strategies.text(max_size=2)
    text_strategy = strategies.lists(fragment_strategy).map("".join)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @for_all(strategies.lists(text_strategy, min_size=1))
    def assert_matches_tokenizer(texts):
        assert [ids.tolist() for ids in encode_texts(cache, pa.array(texts))] == list(
            map(encode, texts)
        )

    assert_matches_tokenizer()


def test_rejects_position_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[1]))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="wherever it stands"):
        count_tokens(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "prefixed.json"))


def test_empty_input_returns_no_counts_or_sequences(spark):
    assert collect_rows(count_tokens(documents(spark, []))) == []
    assert collect_rows(explode_pieces(pack_sequences(documents(spark, [])))) == []


def test_packed_pieces_cover_corpus_with_low_padding(spark, data_dir):
    encode = load_encoder()
    pieces = packed_pieces(spark, data_dir).toArrow().to_pylist()
    pieces_by_doc = group_rows(
        sorted(pieces, key=lambda piece: piece["start"]), "doc_id"
    )
    for row in read_table_rows(data_dir, "documents"):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        start = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)

    sequences = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    for sequence in sequences.values():
        boundaries = np.cumsum([0, *(piece["length"] for piece in sequence)]).tolist()
        assert [piece["offset"] for piece in sequence] == boundaries[
            :-1
        ] and boundaries[-1] <= 2048
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * len(sequences)


@pytest.mark.parametrize("tasks_per_merge", [2, 16])
def test_packing_round_trips_edge_case_rows(spark, monkeypatch, tasks_per_merge):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", tasks_per_merge)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(n, 1 + n % 30)) for n in range(200)),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows, partitions=5))
    sequences = collect_rows(
        pack_sequences(corpus_df, length=66, open_windows=4, max_padding=3, pad_id=7)
    )

    actual = Counter()
    for _, size, token_ids, pieces in sequences:
        ids = np.frombuffer(token_ids, "<u4").tolist()
        assert ids[size:] == ([] if size.bit_count() == 1 else [7] * (66 - size))
        assert size == sum(piece["length"] for piece in pieces) <= 66
        for piece in pieces:
            piece_tokens = ids[piece["offset"] :][: piece["length"]]
            actual.update(
                (piece["doc_id"], *indexed_token)
                for indexed_token in enumerate(piece_tokens, piece["start"])
            )
    encode = load_encoder()
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode(text), 1])
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    assert sum(sequence[1] < 63 for sequence in sequences) <= -(-5 // tasks_per_merge)


def make_pieces(*sizes: int) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, bytes(4 * size)) for doc_id, size in enumerate(sizes)
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(length=10, max_open=2, max_padding=10)
    closed_windows = list(packer.pack(make_pieces(5, 7, 2, 6)))
    assert [[len(piece) for piece in window.pieces] for window in closed_windows] == [
        [7, 2]
    ]
    assert [window.room for window in packer.open] == [4, 5]


def test_padding_and_open_windows_stay_bounded_when_no_two_documents_fit_together():
    packer = BestFitPacker(length=100, max_open=8, max_padding=2)
    rng = random.Random(0)
    sizes, closed_windows = [rng.randint(51, 60) for _ in range(500)], []
    for window in packer.pack(make_pieces(*sizes)):
        assert len(packer.open) <= 8
        closed_windows.append(window)
    closed_windows += packer.drain()
    assert sum(100 - window.room for window in closed_windows) == sum(sizes)
    assert sum(window.room > 2 for window in closed_windows) <= 1
