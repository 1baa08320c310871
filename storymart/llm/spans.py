"""Find and replace text spans using only built-in expressions, in time linear in the text length.

A span is a struct whose first fields are `start` (inclusive) and `end` (exclusive), as zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK = 256
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running fold of the integer array `values`, starting with the initial value 0.

    Appending copies the array, so results are accumulated in blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        results = aggregate(
            block,
            array(initial),
            lambda acc, x: array_append(acc, combine(_last_element(acc), x)),
        )
        return F.slice(results, 2, SCAN_BLOCK)

    def scan_blocks(values: Column) -> Column:
        return aggregate(
            sequence(lit(1), greatest(size(values), lit(1)), lit(SCAN_BLOCK)),
            array(array(lit(0))),
            lambda acc, start: array_append(
                acc,
                scan(
                    F.slice(values, start, SCAN_BLOCK),
                    _last_element(_last_element(acc)),
                ),
            ),
        )

    return flatten(let(values, scan_blocks))


def find_spans(
    text: Column, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping Java regex matches that pass `is_valid`, as `start`, `end`, `value`.

    The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        spans = zip_with(
            matches,
            F.slice(ends, 2, size(matches)),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        valid_spans = F.filter(spans, lambda span: is_valid(span["value"]))
        return when(
            exists(matches, lambda value: is_valid(value)), valid_spans
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a `slice_text(start, end)` function that slices `text` without scanning from the beginning."""

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            span_bytes = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return body(slice_text)

    return let(encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column, Column], Column]
) -> Column:
    """Replace the `n` characters of each span not covered by an earlier span with `replacer(span, n)`."""

    def rebuild(
        sorted_spans: Column,
        max_ends: Column,
        slicer: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = greatest(span["start"], max_ends[i])
            return when(
                span["end"] > start,
                concat(slicer(max_ends[i], start), replacer(span, span["end"] - start)),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            slicer(_last_element(max_ends), length(text)),
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            max_ends,
            lambda max_ends: with_slicer(
                text, lambda slicer: rebuild(sorted_spans, max_ends, slicer)
            ),
        )

    sorted_entries = sort_array(
        transform(spans, lambda s: struct(s["start"], -s["end"], s.alias("span")))
    )
    return when(size(spans) > 0, let(sorted_entries["span"], replace_sorted)).otherwise(
        text
    )


def _last_element(values: Column) -> Column:
    return element_at(values, -1)
