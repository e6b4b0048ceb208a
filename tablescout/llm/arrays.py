"""Array expressions that scale to the large arrays produced by very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a lambda is re-evaluated for every element, and the optimizer may
    inline a column's definition there. Binding the value to a lambda argument prevents this.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def count_covered_positions(starts: Column, width: Column) -> Column:
    """Count the distinct positions covered by windows of ``width`` at ``starts``, which must be ascending."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), width)
    )
    return aggregate(increments, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return a prefix scan in which element i combines the first i ``values`` and the last combines them all.

    ``combine`` must be associative, with 0 as its identity. Appending to an array copies it, so
    the n values are scanned in blocks of about sqrt(n).
    """
    zero = lit(0).cast("bigint")

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        width = sqrt(size(items)).cast("int") + 8
        return transform(
            indices(ceil(size(items) / width)),
            lambda i: F.slice(items, i * width + 1, width),
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_inclusive(block: Column, offset: Column) -> Column:
            return F.slice(scan(block, offset), 2, size(block))

        offsets = scan(
            transform(
                blocks, lambda block: aggregate(block, zero, lambda a, b: combine(a, b))
            ),
            zero,
        )
        return concat(
            array(zero),
            flatten(
                zip_with(blocks, F.slice(offsets, 1, size(blocks)), scan_inclusive)
            ),
        )

    return let(let(values, split_into_blocks), scan_blocks)
