"""Column-expression helpers in IEEE double arithmetic.

Spark runs with ANSI mode on by default, where ``x / 0.0`` raises, and treats
NaN as larger than every number.  These helpers give the IEEE results the
measures need while staying inside built-in expressions (and whole-stage
codegen): nothing here runs Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
POS_INF = float("inf")
NEG_INF = float("-inf")


def nan_lit() -> Column:
    return F.lit(NAN).cast("double")


def null_to_nan(c: Column) -> Column:
    """A double column where null reads as NaN."""
    return F.coalesce(c.cast("double"), nan_lit())


def is_missing(c: Column) -> Column:
    """True for null or NaN; false for numbers and infinities."""
    return c.isNull() | F.isnan(c)


def ieee_div(num: Column, den: Column) -> Column:
    """``num / den`` as IEEE doubles: nonzero / 0 is a signed infinity, 0 / 0 and NaN give NaN.

    The sign of an infinity is that of the numerator (a zero divisor is taken
    as +0, as a standard deviation always is).
    """
    return (F.when(F.isnan(num) | F.isnan(den), nan_lit())
            .when(den == 0.0,
                  F.when(num > 0, F.lit(POS_INF)).when(num < 0, F.lit(NEG_INF)).otherwise(nan_lit()))
            .otherwise(num / den))


# Wide expressions are written as one SQL expression (or one string literal
# that is split and cast) rather than built element by element: each Column
# made in Python is a round trip to the JVM, and a 556-column pack built that
# way costs seconds of planning.  Constant folding turns the literal forms
# into plain literal arrays, so execution is the same.

_SEP = "\x1f"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack(cols: Sequence[str]) -> Column:
    """Pack named columns into one ``array<double>``, null read as NaN."""
    items = ", ".join(f"coalesce(CAST({_quoted(c)} AS DOUBLE), CAST('NaN' AS DOUBLE))" for c in cols)
    return F.expr(f"array({items})").cast("array<double>")


def pack_raw(cols: Sequence[str]) -> Column:
    """Pack named columns into one ``array<double>``, nulls kept."""
    return F.expr("array(" + ", ".join(f"CAST({_quoted(c)} AS DOUBLE)" for c in cols) + ")").cast("array<double>")


def _double_text(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


def double_array_lit(values: Sequence[float]) -> Column:
    """A literal ``array<double>``; NaN and infinities are kept, every value exactly."""
    if len(values) == 0:
        return F.array().cast("array<double>")
    text = ",".join(_double_text(float(v)) for v in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def nullable_double_array_lit(values: Sequence[float | None]) -> Column:
    """A literal ``array<double>`` where ``None`` is null."""
    items = ", ".join("CAST(NULL AS DOUBLE)" if v is None else f"CAST('{_double_text(float(v))}' AS DOUBLE)"
                      for v in values)
    return F.expr(f"array({items})").cast("array<double>")


def string_array_lit(values: Sequence[str]) -> Column:
    """A literal ``array<string>``."""
    if len(values) == 0:
        return F.array().cast("array<string>")
    if any(_SEP in v for v in values):
        raise ValueError("string literal holds the separator character")
    return F.split(F.lit(_SEP.join(values)), _SEP, -1)


def int_array_lit(values: Sequence[int | None]) -> Column:
    """A literal ``array<int>`` where ``None`` is null."""
    items = ", ".join("CAST(NULL AS INT)" if v is None else f"CAST({int(v)} AS INT)" for v in values)
    return F.expr(f"array({items})").cast("array<int>")


def bool_array_lit(values: Sequence[bool]) -> Column:
    """A literal ``array<boolean>``."""
    return F.expr("array(" + ", ".join("true" if v else "false" for v in values) + ")").cast("array<boolean>")


def standardize_array(arr: Column, mean: Sequence[float], scale: Sequence[float]) -> Column:
    """Element-wise ``(v - mean) / scale`` in IEEE arithmetic with literal statistics."""
    m = double_array_lit(mean)
    s = double_array_lit(scale)
    return F.transform(arr, lambda v, i: ieee_div(null_to_nan(v) - F.get(m, i), F.get(s, i)))


def destandardize_array(arr: Column, mean: Sequence[float], scale: Sequence[float]) -> Column:
    """Element-wise ``v * scale + mean`` with literal statistics."""
    m = double_array_lit(mean)
    s = double_array_lit(scale)
    return F.transform(arr, lambda v, i: null_to_nan(v) * F.get(s, i) + F.get(m, i))


def multiply_array(arr: Column, weights: Sequence[float]) -> Column:
    """Element-wise product with literal weights; null counts as NaN."""
    w = double_array_lit(weights)
    return F.transform(arr, lambda v, i: null_to_nan(v) * F.get(w, i))


def sanitize_to_float(arr: Column) -> Column:
    """NaN and null become 0, then each value is rounded to float32 (infinities stay)."""
    return F.transform(arr, lambda v: F.when(is_missing(v), F.lit(0.0)).otherwise(v)).cast("array<float>")


def count_nan(arr: Column) -> Column:
    """Number of NaN or null elements of an array."""
    return F.size(F.filter(arr, lambda v: is_missing(v)))


def product_of(arr: Column) -> Column:
    """Product of an integer array (1 for an empty array)."""
    return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
