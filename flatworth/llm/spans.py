"""Column expressions to find and replace text spans. Offsets are zero-based, in code points, with exclusive ends."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def matches(text: Column, pattern: Column, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as an array of (`start`, `end`, `value`, `before`, `after`) structs.

    `before` and `after` hold up to `context_chars` characters of context, truncated at the neighbouring matches.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, pattern)
    return let(F.struct(values.alias("values"), gaps.alias("gaps")), build_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            F.split(text, ""),
            lambda characters: let(
                max_ends, lambda ends: rebuild_text(characters, sorted_spans, ends)
            ),
        )

    def add_sort_key(span: Column) -> Column:
        fields = {"start": span["start"], "longest": -span["end"], "end": span["end"]}
        fields["replacement"] = span["replacement"]
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.when(
        F.size(spans) > 0,
        let(F.sort_array(F.transform(spans, add_sort_key)), replace_sorted),
    ).otherwise(text)
