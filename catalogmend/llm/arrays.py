"""Work on long arrays in Spark expressions, in time that follows their length.

A fold that grows an array copies it at every step. Folding chunks first and then their results
keeps the copies short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where lambdas use it for every element."""
    return F.transform(F.array(value), body)[0]


def chunks(values: Column) -> Column:
    """The array cut into arrays of ``CHUNK`` elements; an empty array gives one empty chunk."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK)), lambda at: F.slice(values, at, CHUNK))


def running_totals(values: Column) -> Column:
    """For each number of an array of bigint, the sum up to and including it."""

    def last(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0).cast("long"))

    def fold(numbers: Column) -> Column:
        return F.aggregate(numbers, F.expr("CAST(array() AS ARRAY<BIGINT>)"), lambda done, n: F.concat(done, F.array(last(done) + n)))

    def joined(parts: Column) -> Column:
        ends = fold(F.transform(parts, last))
        return F.flatten(F.zip_with(parts, ends, lambda part, end: F.transform(part, lambda total: total + end - last(part))))

    return bound(values, lambda all_values: bound(F.transform(chunks(all_values), fold), joined))
