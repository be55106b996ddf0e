"""The preparation, record, scoring and fitting jobs against brute-force NumPy and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest

import brute
from atmoframe import queries as q
from atmoframe.layout import DEFAULT_LAYOUT as L
from compare import assert_same, spark_frame
from table_folders import data_dir

# Small hold-outs so that statistics and scaled values come from real rows,
# and the default, under which no test table has a row outside the hold-out.
HOLDOUTS = [("odd", 7), ("sf0.01", 20), ("odd", 1_009_152)]


@pytest.mark.parametrize("scale,n", HOLDOUTS)
def test_prepare_table_matches_numpy(spark, scale, n):
    folder = data_dir(scale)
    got = spark_frame(q.prepare_table(spark, folder, n))
    want = brute.examples(folder, n)
    assert list(got.columns) == ["row_no", "shard", "x", "y"]
    assert_same(got, want[got.columns], ["row_no"], rtol=1e-6, atol=1e-30)


@pytest.mark.parametrize("scale,n", [("odd", 7), ("sf0.01", 20)])
def test_predict_submission_matches_numpy(spark, scale, n):
    folder = data_dir(scale)
    got = spark_frame(q.predict_submission(spark, folder, n_holdout=n))
    want = brute.predictions(folder, n)
    assert_same(got, want, ["row_no", "target"], rtol=1e-9, atol=1e-18)


def test_submission_csv_has_template_order(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "submission")
    q.predict_submission(spark, folder, out, n_holdout=7)
    from atmoframe.sources.submission import csv_path
    import glob
    import pandas as pd
    files = sorted(glob.glob(csv_path(out).removeprefix("file:") + "/*.csv"))
    csv = pd.concat([pd.read_csv(f) for f in files])
    tmpl = brute.table(folder, "target_template").sort_values("row_no")
    assert list(csv.columns) == ["sample_id"] + [c for c in tmpl.columns if c not in ("row_no", "sample_id")]
    assert list(csv["sample_id"]) == list(tmpl["sample_id"])


def _fit_errors(spark, folder: str, n: int):
    from atmoframe.plans.fit import fit_regressor as fit_run
    from atmoframe.plans.prepare import prepared
    from atmoframe.workspace import new_folder
    examples = prepared(spark, folder, n).examples(spark)
    model = fit_run(spark, examples, new_folder(spark, "test-model"), L)
    ex = brute.examples(folder, n)
    train = ex[ex["shard"].isin(range(8, 100))]
    valid = ex[ex["shard"].isin(range(0, 8))]
    x = np.stack(train["x"]).astype(np.float64)
    y = np.stack(train["y"]).astype(np.float64)
    lam = 0.001 * len(x)
    xc, yc = x - x.mean(0), y - y.mean(0)
    exact = np.linalg.solve(xc.T @ xc + lam * np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean(0) - x.mean(0) @ exact
    rows = sorted(model.collect(), key=lambda r: r["pos"])
    coef = np.stack([np.asarray(r["coef"]) for r in rows]).T
    icpt = np.array([r["intercept"] for r in rows])
    xv, yv = np.stack(valid["x"]).astype(np.float64), np.stack(valid["y"]).astype(np.float64)
    zero_inputs = ~(x != 0).any(axis=0)
    assert np.all(coef[zero_inputs] == 0)
    return (np.mean((xv @ coef + icpt - yv) ** 2), np.mean((xv @ exact + b - yv) ** 2),
            np.mean((y.mean(0) - yv) ** 2))


def test_fit_regressor_is_the_exact_ridge_minimiser(spark):
    # 85 training rows for 556 inputs: the fit overfits, but it must still be the exact minimiser
    model, exact, _ = _fit_errors(spark, data_dir("sf0.01"), 20)
    assert model <= exact * 1.01 + 1e-12
