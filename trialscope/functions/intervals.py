"""Point-in-interval matching as an equi-join, through dyadic blocks.

An integer interval [lo, hi] inside [0, 2^LEVELS) is the disjoint union of
at most two aligned blocks per level (its canonical dyadic cover); a point
lies in exactly one block of each level.  Giving each interval its cover
blocks and each point its LEVELS + 1 enclosing blocks turns "lo <= d <= hi"
into an equality on (level, block): every (point, interval) pair that
overlaps meets in exactly one block, and no other pair meets.  Counts per
block can be summed without ever forming the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points and bounds live in [0, 2^LEVELS); 2^16 days is about 179 years.
LEVELS = 16
DOMAIN_MAX = (1 << LEVELS) - 1


def _block(level: int, block: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), block.cast("bigint").alias("block"))


def dyadic_cover(lo: Column, hi: Column) -> Column:
    """array<struct<level, block>>: the canonical cover of [lo, hi]; empty when lo > hi.

    ``lo`` and ``hi`` must already be clamped into [0, DOMAIN_MAX].
    """
    items = []
    for level in range(LEVELS + 1):
        a = F.shiftright(lo + ((1 << level) - 1), level)
        b = F.shiftright(hi + 1, level) - 1
        fits = a <= b
        if level < LEVELS:
            pa = F.shiftright(lo + ((1 << (level + 1)) - 1), level + 1)
            pb = F.shiftright(hi + 1, level + 1) - 1
            parent = pa <= pb
            left = fits & (~parent | (a < pa * 2))
            right = fits & (b > a) & (~parent | (b > pb * 2 + 1))
        else:
            left = fits
            right = fits & (b > a)
        items.append(F.when(left, _block(level, a)))
        items.append(F.when(right, _block(level, b)))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def enclosing_blocks(point: Column) -> Column:
    """array<struct<level, block>>: the block of each level that holds ``point``."""
    return F.array(*[_block(level, F.shiftright(point, level)) for level in range(LEVELS + 1)])
