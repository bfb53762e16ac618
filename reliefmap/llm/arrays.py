"""Work along long arrays inside a row, with Spark's own functions.

Adding to an array copies it, so building one item by item takes time with the square of its
length. Arrays are therefore cut into blocks of about the square root of their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def blocks(values: Column) -> Column:
    """``values`` cut into arrays of about the square root of their number; the last may be empty."""

    def cut(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v) + 1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / width).cast("int")), lambda i: F.slice(v, i * width + 1, width))

    return let(values, cut)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of some non-negative integers, ``merge`` of it and all before it, beginning with 0."""

    def along(start: Column, items: Column) -> Column:
        grown = F.aggregate(items, F.array(start), lambda out, x: F.concat(out, F.array(merge(F.element_at(out, -1), x))))
        return F.slice(grown, F.lit(2), F.size(items))

    zero = F.lit(0)
    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, zero, merge))
    starts = lambda parts: F.concat(F.array(zero), along(zero, totals(parts)))
    return let(
        blocks(values),
        lambda parts: F.flatten(F.zip_with(parts, F.slice(starts(parts), F.lit(1), F.size(parts)), lambda part, s: along(s, part))),
    )


def cut_text(text: Column, spans: Column) -> Column:
    """Texts of ``spans`` (``from, upto`` in code points, in order, not overlapping).

    Finding a place in a text means reading up to it. Each block of spans is cut out first, and its
    spans from that.
    """

    def texts(part: Column) -> Column:
        first = part[0]["from"]
        section = F.substr(text, first + 1, F.element_at(part, -1)["upto"] - first)
        return let(section, lambda s: F.transform(part, lambda p: F.substr(s, p["from"] - first + 1, p["upto"] - p["from"])))

    return F.flatten(F.transform(F.filter(blocks(spans), lambda part: F.size(part) > 0), texts))
