"""Finding and replacing stretches of a text with SQL functions alone, in about linear time.

A span is a struct that begins with ``start`` and ``end``, in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 256
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the value, which is computed once however often and wherever the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _sequential_scan(values: Column, combine: Callable, first: Column) -> Column:
    def append(so_far: Column, value: Column) -> Column:
        return concat(so_far, array(combine(element_at(so_far, -1), value)))

    return aggregate(values, array(first), append)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Element ``i`` combines 0 with the first ``i`` integers, so there is one more than of those.

    Appending to an array copies it. Scanning chunks, and then their totals, keeps the copies short.
    """

    def scan(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda a, b: combine(a, b))
        )
        carried = F.slice(_sequential_scan(totals, combine, lit(0)), 1, size(chunks))
        scanned = zip_with(
            chunks,
            carried,
            lambda chunk, first: F.slice(
                _sequential_scan(chunk, combine, first), 2, _CHUNK_SIZE
            ),
        )
        return concat(array(lit(0)), flatten(scanned))

    def in_chunks(whole: Column) -> Column:
        firsts = sequence(lit(1), greatest(size(whole), lit(1)), lit(_CHUNK_SIZE))
        return transform(firsts, lambda first: F.slice(whole, first, _CHUNK_SIZE))

    return let(let(values, in_chunks), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches of a pattern, as spans with their ``value``.

    The pattern must not match the empty string.
    """

    def locate(found: Column) -> Column:
        steps = zip_with(
            split(text, pattern), found, lambda gap, value: length(gap) + length(value)
        )
        return let(
            prefix_scan(steps, add),
            lambda ends: transform(found, _make_span_builder(ends)),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda found: when(size(found) > 0, locate(found)).otherwise(array()),
    )


def _make_span_builder(ends: Column) -> Callable[[Column, Column], Column]:
    def span(value: Column, number: Column) -> Column:
        end = ends[number + 1]
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return span


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each span, in the order of their starts, exchanged for its ``replacement``.

    Of a span that overlaps earlier ones only the rest counts, and ``replacement`` is given that.
    """

    def rebuild(wide: Column, spans: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder takes off one byte order mark, which must not be the text's own.
            cut = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(_BYTE_ORDER_MARK), cut), "UTF-32")

        def piece(span: Column, number: Column) -> Column:
            rest = span.withField("start", greatest(span["start"], covered[number]))
            lead_in = between(covered[number], span["start"])
            return when(
                span["end"] > covered[number], concat(lead_in, replacement(rest))
            )

        tail = between(element_at(covered, -1), length(text))
        return concat(array_join(transform(spans, piece), ""), tail)

    def replaced(spans: Column) -> Column:
        # With four bytes per code point, a stretch is cut out without counting from the start.
        wide = encode(text, "UTF-32")
        covered = prefix_scan(spans["end"], greatest)
        rebuilt = let(
            wide,
            lambda wide: let(covered, lambda covered: rebuild(wide, spans, covered)),
        )
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, replaced)
