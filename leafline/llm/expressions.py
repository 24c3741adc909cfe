"""Array expression helpers implemented using only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
)

# Appending copies the array, so running totals are computed in chunks of this size.
_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array."""

    def accumulate_chunk(initial_total: Column, chunk: Column) -> Column:
        totals = aggregate(
            chunk,
            array(initial_total),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(totals, 2, _CHUNK_SIZE)

    def accumulate_all_chunks(values: Column) -> Column:
        def append_chunk(acc: Column, chunk_start: Column) -> Column:
            initial_total = coalesce(
                try_element_at(try_element_at(acc, lit(-1)), lit(-1)), lit(0)
            )
            return array_append(
                acc,
                accumulate_chunk(
                    initial_total, F.slice(values, chunk_start, _CHUNK_SIZE)
                ),
            )

        chunk_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE)
        )
        return flatten(
            aggregate(chunk_starts, array().cast("ARRAY<ARRAY<INT>>"), append_chunk)
        )

    return let(values, accumulate_all_chunks)
