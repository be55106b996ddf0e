"""Physical corrections of predicted water tendencies.

Both rules act on destandardised predictions ``p`` (368 per row) and the raw,
unscaled input state ``q`` of the same water species and level:

* override: at cloud-water levels 12..27 the prediction becomes ``-q / 1200``,
  the tendency that removes the present cloud water in one 1,200 s step;
* clamp: on the 180 water targets, with ``r = 0 if p == 0 else q / p``, a
  prediction with ``-1200 < r < 0`` (both strict) would carry the water across
  zero within one step, so it becomes ``-q / 1200``.

Both write the same value, so their order does not matter.  The rules are one
``transform`` over the prediction array: no explode, no join, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atmoframe.functions.arrays import bool_array_lit, int_array_lit, nan_lit
from atmoframe.layout import DEFAULT_LAYOUT, Layout


def _source_positions(layout: Layout) -> Column:
    """Per target, the input position of its water state, or -1."""
    src = [-1] * layout.n_targets
    for t, i in layout.water_pairs:
        src[t] = i
    return int_array_lit(src)


def _override_flags(layout: Layout) -> Column:
    flags = [False] * layout.n_targets
    for t in layout.prediction_override_targets:
        flags[t] = True
    return bool_array_lit(flags)


def _state(x: Column, src: Column, j: Column) -> Column:
    idx = F.get(src, j)
    return F.when(idx >= 0, F.coalesce(F.get(x, idx), nan_lit())).otherwise(nan_lit())


def clamp_applies(p: Column, q: Column, step: float) -> Column:
    """``-step < r < 0`` with ``r = 0 if p == 0 else q / p``; false when r is NaN."""
    r = F.when(p == 0.0, F.lit(0.0)).otherwise(q / p)
    return ~F.isnan(r) & (r > -step) & (r < 0.0)


def override_values(p: Column, x: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Predictions with the cloud-water override applied."""
    src, flags, step = _source_positions(layout), _override_flags(layout), layout.step_seconds
    return F.transform(p, lambda v, j: F.when(F.get(flags, j), -_state(x, src, j) / step).otherwise(v))


def clamp_values(p: Column, x: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Predictions with the depletion clamp applied to the water targets."""
    src, step = _source_positions(layout), layout.step_seconds

    def one(v: Column, j: Column) -> Column:
        q = _state(x, src, j)
        return F.when((F.get(src, j) >= 0) & clamp_applies(v, q, step), -q / step).otherwise(v)

    return F.transform(p, one)


def corrected_values(p: Column, x: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Predictions with both corrections (the clamp tests the uncorrected prediction)."""
    src, flags, step = _source_positions(layout), _override_flags(layout), layout.step_seconds

    def one(v: Column, j: Column) -> Column:
        q = _state(x, src, j)
        hit = F.get(flags, j) | ((F.get(src, j) >= 0) & clamp_applies(v, q, step))
        return F.when(hit, -q / step).otherwise(v)

    return F.transform(p, one)


def correction_flags(p: Column, x: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Per target: struct(override, clamp) booleans, for counting what the rules changed."""
    src, flags, step = _source_positions(layout), _override_flags(layout), layout.step_seconds

    def one(v: Column, j: Column) -> Column:
        q = _state(x, src, j)
        return F.struct(F.get(flags, j).alias("override"),
                        ((F.get(src, j) >= 0) & clamp_applies(v, q, step)).alias("clamp"))

    return F.transform(p, one)
