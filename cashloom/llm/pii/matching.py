"""Column expressions that extract regex matches and their offsets in the text."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that no pattern matches: a match delimiter and its replacement in the input.
_MARK, _STAND_IN = "\x01", "\x02"
_CONTEXT_CHARS = 40
_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative aggregates of an integer array, including the initial value 0.

    Appending to an array copies it, so long arrays are processed in blocks. ``values`` is
    referenced repeatedly and should be a plain column or bound by ``let``.
    """

    def scan_block(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def append_block(acc: Column, block_index: Column) -> Column:
        carry = F.element_at(F.element_at(acc, -1), -1)
        block = scan_block(
            F.slice(values, block_index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE), carry
        )
        return F.concat(acc, F.array(F.slice(block, 2, _SCAN_BLOCK_SIZE)))

    block_indices = F.sequence(
        F.lit(0), (F.size(values) / _SCAN_BLOCK_SIZE).cast("int")
    )
    return F.flatten(
        F.aggregate(block_indices, F.array(F.array(F.lit(0))), append_block)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    Each match has ``start`` and ``end`` offsets in code points, its ``value``, and the context
    ``before`` and ``after`` it. Spark's regex functions only report the first match's position, so
    offsets are computed by splitting the text into alternating gaps and matches and summing lengths.
    """

    def build_match_structs(parts: Column, offsets: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
            lambda i: F.struct(
                F.get(offsets, i).alias("start"),
                F.get(offsets, i + 1).alias("end"),
                F.get(parts, i).alias("value"),
                F.substring(F.get(parts, i - 1), -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(F.get(parts, i + 1), 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(parts: Column) -> Column:
        offsets = let(
            F.transform(parts, F.length), lambda lengths: prefix_scan(lengths, add)
        )
        return F.when(
            F.size(parts) > 1,
            let(offsets, lambda bound: build_match_structs(parts, bound)),
        )

    sanitised = F.replace(text, F.lit(_MARK), F.lit(_STAND_IN))
    return let(
        F.split(F.regexp_replace(sanitised, pattern, f"{_MARK}$0{_MARK}"), _MARK),
        locate_matches,
    )
