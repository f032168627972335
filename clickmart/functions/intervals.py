"""Matching points with the intervals that contain them through equal keys.

The number line is cut into blocks of 1, 2, 4, ... places. Any interval is a
union of at most two blocks of each size, and a point lies in one block of each
size. So a point lies in an interval exactly if the two share a block, and they
share only one: joining on blocks finds every pair once and no false ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.columns import col


def _whole_blocks(place: Column, level: Column) -> Column:
    return F.call_function("shiftright", place, level)


def covering_blocks(start: str | Column, end: str | Column, bits: int) -> Column:
    """The blocks (level, block) that make up the interval from ``start`` up to but without ``end``.

    Both are whole numbers from 0 to 2^bits. An empty interval has no blocks.
    """
    first, past = col(start).cast("long"), col(end).cast("long")

    def of_size(level: Column) -> Column:
        low, high = -_whole_blocks(-first, level), _whole_blocks(past, level)
        after_low = low + low % 2
        return F.array(
            F.when((low % 2 == 1) & (low < high), F.struct(level.alias("level"), low.alias("block"))),
            F.when((high % 2 == 1) & (after_low < high), F.struct(level.alias("level"), (high - 1).alias("block"))),
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(bits)), of_size)))


def containing_blocks(point: str | Column, bits: int) -> Column:
    """The blocks (level, block) that hold a whole number from 0 to below 2^bits."""
    place = col(point).cast("long")
    return F.transform(
        F.sequence(F.lit(0), F.lit(bits)), lambda level: F.struct(level.alias("level"), _whole_blocks(place, level).alias("block"))
    )
