"""Tokenizers that are applied one pre-token at a time, with the same ids as for whole texts."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.buffers import bytes_and_offsets

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# In UTF-8, all white space beyond ASCII begins with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters. Unicode normalisation never joins one with its neighbour.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# What SentencePiece writes for a space, and reads as one.
_SPACE_MARK = "▁"
# Texts on which a tokenizer shows whether it may be applied one pre-token at a time.
_PROBE_TEXTS = ("It's one of the  two,\n\nthree.\nfour \t 56 é ", " in a\r\nb   c")


@dataclass(frozen=True)
class EntryFormat:
    """What a lookup keeps of a pre-token's ids."""

    of: Callable[[list[int]], object]
    arrow_type: pa.DataType
    sql_type: str


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


LENGTH_FORMAT = EntryFormat(len, pa.int32(), "int")
IDS_FORMAT = EntryFormat(_pack_ids, pa.binary(), "binary")


def _split_at(
    data: np.ndarray, offsets: np.ndarray, at: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[at] = is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
    return pre_tokens, np.searchsorted(cuts, offsets)


class JsonEncoder:
    """Cuts texts into pre-tokens and encodes these, given a ``tokenizers`` JSON definition.

    Cuts lie before the white space that leads a word, and before the punctuation that ends it.
    """

    def __init__(self, definition: bytes, entry: EntryFormat):
        self._entry = entry
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > 32
        self._opens_word[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added)]
        ] = False
        marks = set(string.punctuation).difference(*added)
        self._ends_word = np.isin(np.arange(256), list(map(ord, marks)))
        self._spelling = self._learn_spelling(added)
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch

    def _model_input(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _learn_spelling(self, added: list[str]) -> dict[int, str]:
        """How a plain word reaches the tokenizer's model, letter by letter, if it is that simple.

        Normalising and splitting take two thirds of the tokenizer's time, which this saves.
        """
        seen = {letter: self._model_input(letter) for letter in _PLAIN_LETTERS}
        letters = {
            letter: parts[0] for letter, parts in seen.items() if len(parts) == 1
        }
        spelling = str.maketrans({" ": "".join(self._model_input(" ")), **letters})
        word = "".join([*letters, *reversed(letters)])
        holds = all(
            self._model_input(w) == [w.translate(spelling)] for w in (word, f" {word}")
        )
        may_hide_a_token = any(set(token) <= {" ", *letters} for token in added)
        return spelling if holds and not may_hide_a_token else {}

    def is_irregular(self) -> bool:
        """Whether merges are left out at random."""
        return bool(getattr(self._tokenizer.model, "dropout", None))

    def ids(self, text: str) -> list[int]:
        """The ids of a whole text, without added special tokens."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pre-tokens in order, and the boundaries of the texts among them."""
        data, offsets = bytes_and_offsets(texts)
        # White space and the common punctuation come before all letters.
        at = np.flatnonzero(data[1:-1] < ord("A")) + 1
        before = data[at - 1]
        here = data[at]
        after = data[at + 1]
        leads_word = _IS_SPACE[here] & self._opens_word[after]
        return _split_at(
            data, offsets, at[leads_word | (_IS_LETTER[before] & self._ends_word[here])]
        )

    def encode(self, pre_tokens: Iterable[str]) -> list:
        """The entry of each pre-token, from the tokenizer itself."""
        tokenize = self._tokenizer.model.tokenize
        spelling = self._spelling

        def ids(pre_token: str) -> list[int]:
            if self._is_plain_word(pre_token):
                return [token.id for token in tokenize(pre_token.translate(spelling))]
            return self.ids(pre_token)

        return list(map(self._entry.of, map(ids, pre_tokens)))


class SentencePieceEncoder:
    """Cuts texts before their single spaces and encodes the parts, given a SentencePiece model.

    Such a model begins a text as if a space came first. So each text is given that space, and every
    pre-token loses its own on the way to the model.
    """

    def __init__(self, definition: bytes, entry: EntryFormat):
        self._entry = entry
        self._processor = SentencePieceProcessor(model_proto=definition)

    def is_irregular(self) -> bool:
        """Whether some piece reaches from one word into the next."""
        pieces = map(self._processor.id_to_piece, range(self._processor.vocab_size()))
        return any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)

    def ids(self, text: str) -> list[int]:
        """The ids of a whole text, without added special tokens."""
        return self._processor.encode(text)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pre-tokens in order, and the boundaries of the texts among them."""
        data, offsets = bytes_and_offsets(texts)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_space = data == ord(" ")
        may_end_space = is_space | (data == _SPACE_MARK.encode()[-1])
        stands_alone = ~may_end_space[:-2] & is_space[1:-1] & ~is_space[2:]
        return _split_at(data, offsets, np.flatnonzero(stands_alone) + 1)

    def encode(self, pre_tokens: Iterable[str]) -> list:
        """The entry of each pre-token, from the tokenizer itself."""
        return [self._entry.of(self.ids(pre_token[1:])) for pre_token in pre_tokens]


Encoder = JsonEncoder | SentencePieceEncoder


def load_encoder_factory(path: str) -> Callable[[EntryFormat], Encoder]:
    """What makes the encoders of a ``.model`` or JSON file, in a form that can be sent to tasks.

    Raises ``ValueError`` for a tokenizer whose tokens cross words or depend on their place.
    """
    kind = SentencePieceEncoder if Path(path).suffix == ".model" else JsonEncoder
    make_encoder = partial(kind, Path(path).read_bytes())
    encoder = make_encoder(IDS_FORMAT)
    pre_tokens, _ = encoder.cut(pa.array(_PROBE_TEXTS))
    whole = b"".join(IDS_FORMAT.of(encoder.ids(probe)) for probe in _PROBE_TEXTS)
    if encoder.is_irregular() or b"".join(encoder.encode(pre_tokens.tolist())) != whole:
        raise ValueError(
            f"{path} doesn't encode a word the same way wherever it stands."
        )
    return make_encoder
