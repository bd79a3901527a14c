"""Column expressions over texts and arrays that run without Python."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def tokenize_words(text: Column | str) -> Column:
    """The words between ASCII white space; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body or its lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(
    values: Column, start: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """``start`` followed by the result of folding in each of ``values``, as for a running total.

    Appending to an array copies it, so the values are taken in blocks of the square root of their
    number, which keeps long arrays from costing quadratic time.
    """

    def append(results: Column, value: Column) -> Column:
        return F.array_append(results, combine(F.element_at(results, -1), value))

    def append_block(results: Column, block: Column) -> Column:
        continued = F.aggregate(block, F.array(F.element_at(results, -1)), append)
        return F.concat(results, F.slice(continued, 2, F.size(block)))

    def fold(items: Column) -> Column:
        width = F.sqrt(F.size(items)).cast("int") + 1
        blocks = F.transform(
            F.sequence(F.lit(0), F.size(items), width),
            lambda at: F.slice(items, at + 1, width),
        )
        return F.aggregate(blocks, F.array(start), append_block)

    return let(values, fold)
