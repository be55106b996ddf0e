"""Random orders that are computed row by row instead of sorted."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mixing steps, and how often at most a number beyond the range is moved on.
ROUNDS, WALKS = 4, 24


def quotient(value: Column, n: int) -> Column:
    """Exact whole-number division of a long from 0 on by a positive constant."""
    return ((value - F.pmod(value, F.lit(n))) / F.lit(n)).cast("long")


def permuted(place: Column, n: int, *key: object) -> Column:
    """Where the row at ``place`` of 0..n-1 goes in an order of all ``n`` that looks random and is fixed by ``key``.

    The places fill a grid.  Rows and columns of the grid are shifted in turn, each by a hash of the other coordinate, which
    maps the grid one to one onto itself (a Feistel network).  The grid has a few cells more than ``n``; a place that lands on
    one of them is moved on until it is back in range, so all results are different and below ``n``.
    """
    wide = math.isqrt(max(n - 1, 0)) + 1
    high = max(1, -(-n // wide))

    def turn(x: Column) -> Column:
        row, column = quotient(x, wide), F.pmod(x, F.lit(wide))
        for i in range(ROUNDS):
            draw = F.xxhash64(*map(F.lit, key), F.lit(i), column if i % 2 == 0 else row)
            if i % 2 == 0:
                row = F.pmod(row + F.pmod(draw, F.lit(high)), F.lit(high))
            else:
                column = F.pmod(column + F.pmod(draw, F.lit(wide)), F.lit(wide))
        return row * wide + column

    out, beyond = turn(place.cast("long")), high * wide - n
    if beyond > 0:
        # More walks than cells beyond the range are never needed, and with a large grid hardly ever two.
        out = F.aggregate(F.sequence(F.lit(1), F.lit(min(beyond, WALKS))), out, lambda x, _: F.when(x < n, x).otherwise(turn(x)))
    return out
