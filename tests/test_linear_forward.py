"""The linear model's treatment of NaN and infinite inputs against plain sums."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from atmoframe.operators.scoring import linear_forward, score_rows


def test_odd_inputs_match_plain_sums():
    draw = np.random.default_rng(0)
    coef = draw.normal(size=(5, 6)) * (draw.random((5, 6)) > 0.3)
    coef[0] = np.abs(coef[0]) + 1
    x = draw.normal(size=(300, 6))
    x[draw.random(x.shape) < 0.1] = np.inf
    x[draw.random(x.shape) < 0.1] = -np.inf
    x[draw.random(x.shape) < 0.05] = np.nan
    with np.errstate(invalid="ignore"):
        want = (x[:, None, :] * coef).sum(2) + 1
        got = linear_forward(x, coef, np.ones(5))
    np.testing.assert_allclose(got, want, rtol=1e-12)
    assert np.isinf(want).any() and np.isnan(want).any() and np.isfinite(want).any()


def test_few_rows_at_a_time_are_widened():
    draw = np.random.default_rng(1)
    x, coef = draw.normal(size=(10_000, 556)).astype(np.float32), draw.normal(size=(4, 556))
    rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 556).cast(pa.list_(pa.float32()))
    tracemalloc.start()
    got = score_rows(rows, coef, np.ones(4), 1024)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(np.array(got.to_pylist()), x.astype(float) @ coef.T + 1, rtol=1e-9, atol=1e-9)
    assert peak < x.nbytes  # all rows in double precision would be twice that
