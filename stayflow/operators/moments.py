"""Lookups of what held at a moment, for states that hold over periods of a feed.

Positions in the feed are cut into ranges of 1, 8, 64, ... positions. A period is split into the few
largest ranges that fill it, and a moment lies in one range of each size. A period thus covers a moment exactly if
they have one range in common, which turns the search into an equality join or an aggregate
by range. A state that always holds is a single row, and no key's periods are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.operators.common import last_value_before

STEP_BITS = 3


def range_levels(end: int) -> int:
    """How many sizes of ranges it takes until one holds all positions below ``end``."""
    levels = 1
    while 1 << STEP_BITS * (levels - 1) < end:
        levels += 1
    return levels


def range_end(end: int) -> int:
    """The end of the smallest range that holds all positions below ``end``: a period up to there is a single range."""
    return 1 << STEP_BITS * (range_levels(end) - 1)


def _name(number: Column, level: int) -> Column:
    return number * 32 + level


def moment_ranges(position: Column, levels: int) -> Column:
    """The ranges that hold a position, one of each size."""
    return F.array(*[_name(F.shiftright(position, STEP_BITS * level), level) for level in range(levels)])


def period_ranges(since: Column, until: Column, levels: int) -> Column:
    """The ranges that together hold the positions from ``since`` up to, but without, ``until``."""
    def numbers(start: Column, end: Column, level: int) -> Column:
        found = F.transform(F.sequence(start, F.greatest(start, end - 1)), lambda number: _name(number, level))
        return F.when(start < end, found).otherwise(F.array().cast("array<bigint>"))

    parts = []
    for level in range(levels):
        inside = lambda at: (F.shiftright(since + ((1 << STEP_BITS * at) - 1), STEP_BITS * at), F.shiftright(until, STEP_BITS * at))
        (start, end), (wide_start, wide_end) = inside(level), inside(level + 1)
        wider = (wide_start < wide_end) & F.lit(level + 1 < levels)  # the middle belongs to larger ranges
        parts += [numbers(start, F.when(wider, F.shiftleft(wide_start, STEP_BITS)).otherwise(end), level),
                  numbers(F.when(wider, F.shiftleft(wide_end, STEP_BITS)).otherwise(end), end, level)]
    return F.concat(*parts)


def with_next(changes: DataFrame, key: str, end: int, order: str = "seq", name: str = "until") -> DataFrame:
    """``changes`` plus ``name``: the ``order`` of the next change of the same ``key``, or ``end``."""
    backwards = last_value_before(changes.withColumn("_back", -F.col(order)), key, "_back", F.col(order), name)
    return backwards.drop("_back").withColumn(name, F.coalesce(name, F.lit(end).cast("bigint")))
