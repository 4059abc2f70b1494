"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playmart.llm.spans import let, find_match_spans

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _count_digits(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]", ""))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )
    return checksum % 10 == 0


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class IdentifierType:
    """A type of identifier. Matches of ``pattern`` that fail ``valid`` are discarded entirely."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: lit(True)


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _count_digits(value).between(12, 19) & _passes_luhn(value),
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_digits(value).between(9, 15),
    ),
)


def build_named_entity_type(type_name: str, names: Iterable[str]) -> IdentifierType:
    """Build an identifier type from a list of entity names, such as diagnoses or clients.

    Names match as whole words, case-insensitively and across any whitespace, longest first.
    Every name is tried at every word, so this scales to hundreds of names rather than millions.
    """
    patterns = {r"\s++".join(map(re.escape, name.split())) for name in names} - {""}
    if not patterns:
        raise ValueError(f"The kind {type_name} needs at least one name.")
    alternation = "|".join(
        sorted(patterns, key=lambda pattern: (-len(pattern), pattern))
    )
    return IdentifierType(
        type_name, f"(?iU)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"
    )


def find_identifiers(
    text: Column, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return all identifier spans with ``kind`` and ``value``, sorted by start, then type order.

    Types are matched independently, so their spans may overlap. Null text gives an empty array.
    """
    if not identifier_types:
        raise ValueError("There must be at least one kind of identifier.")
    # Every built-in type requires a digit or an at sign, so many texts can skip the full search.
    prefilter = "[0-9@]" if set(identifier_types) <= set(IDENTIFIER_TYPES) else ""

    def find_type_spans(rank: int, id_type: IdentifierType, text: Column) -> Column:
        valid_spans = F.filter(
            find_match_spans(text, id_type.pattern),
            lambda span: id_type.valid(span["value"]),
        )
        return transform(
            valid_spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span.withField("kind", lit(id_type.name)).alias("span"),
            ),
        )

    def find_all_spans(text: Column) -> Column:
        spans = concat(
            *(
                find_type_spans(rank, id_type, text)
                for rank, id_type in enumerate(identifier_types)
            )
        )
        return when(text.rlike(prefilter), sort_array(spans)["span"]).otherwise(array())

    return let(text, find_all_spans)
