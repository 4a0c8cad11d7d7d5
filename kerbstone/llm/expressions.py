"""Column expressions that find and replace spans in time roughly linear in the text length."""

from __future__ import annotations

import codecs
import json
import operator
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_CHARACTERS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation."""
    return transform(F.array(value), body)[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words``, preferring the longest."""
    sorted_words = sorted(words, key=lambda word: (-len(word), word))
    return f"(?:{'|'.join(map(re.escape, sorted_words))})"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    Each span has the matched ``value``, zero-based ``start`` and exclusive ``end`` offsets in code
    points, and ``before`` and ``after`` context that stops at the adjacent matches. The pattern
    must not match the empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(end_deltas, operator.add),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``.

    ``spans`` must be sorted by ``start``. Overlapping spans are merged and use the replacement
    for the first span.
    """

    def splice(sorted_spans: Column, utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), replacement(span)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slices use direct offsets instead of scanning from the start.
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        bindings = struct(
            encode(text, "UTF-32").alias("units"), max_ends.alias("reach")
        )
        spliced = let(
            bindings, lambda bound: splice(sorted_spans, bound.units, bound.reach)
        )
        return when(size(sorted_spans) > 0, spliced).otherwise(text)

    return let(spans, replace)
