"""Helpers for building complex column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at each reference, and for each element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return call_function("div", dividend, lit(divisor))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an array with an associative function, e.g. its prefix sums.

    Each pass doubles the range that an element covers. This takes O(n log n) steps, whereas
    appending one result at a time would copy O(n^2) elements.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def stride_exponents(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 1).cast("int"))

    return let(
        values, lambda items: aggregate(stride_exponents(items), items, scan_step)
    )
