"""Whole runs: fitting and submitting, the trained network, resumed training, the backtest and the manifest."""

from __future__ import annotations

import math

import numpy as np
import pytest

import brute
from atmoframe import queries as q
from atmoframe.layout import DEFAULT_LAYOUT as L
from atmoframe.workspace import new_folder
from compare import assert_same, spark_frame
from table_folders import data_dir, duck

FOLDER = data_dir("sf0.01")


def tenth(folder):
    return -(-len(brute.table(folder, "column_train")) // 10)


def test_manifest_matches_sql(spark):
    got = q.snapshot_manifest(spark, FOLDER)
    assert got.count() == 53_304 and got.select("year", "month", "day", "second").distinct().count() == 53_304
    found = spark_frame(got.where("input_fetched_at IS NOT NULL OR output_fetched_at IS NOT NULL")
                        .selectExpr("input_path", "output_path", "unix_micros(input_fetched_at) AS i", "unix_micros(output_fetched_at) AS o"))
    want = {p: t for p, t in duck(FOLDER).sql("SELECT path, epoch_us(max(fetched_at)) FROM snapshot_vars GROUP BY path").fetchall()}
    listed = {p: t for a, b, i, o in found.itertuples(index=False) for p, t in ((a, i), (b, o)) if t is not None and not math.isnan(t)}
    assert listed == want


def test_fitted_model_takes_the_place_of_the_supplied_one(spark):
    out = new_folder(spark, "fit")
    got = spark_frame(q.fit_and_submit(spark, FOLDER, out))
    again = spark_frame(q.predict_submission(spark, FOLDER, n_holdout=tenth(FOLDER), model_path=out + "/linear_model"))
    assert_same(got, again, ["row_no", "target"], rtol=1e-9, atol=1e-18)
    assert spark.read.parquet(out + "/validation").first()["mse"] > 0
    supplied = spark_frame(q.predict_submission(spark, FOLDER, n_holdout=tenth(FOLDER)))
    assert (got["value"].astype(float) - supplied["value"].astype(float)).abs().max() > 0


def network(x, w):
    """The column network for one row of standardised inputs, from its layers' tensors."""
    def norm(h, name):
        d = h - h.mean(-1, keepdims=True)
        return d / np.sqrt((d * d).mean(-1, keepdims=True) + 1e-6) * w[name + "/gamma"] + w[name + "/beta"]

    act = np.vectorize(lambda v: v * (1 + math.erf(v / math.sqrt(2))) / 2)

    def lin(h, name):
        k = w[name + "/kernel"]
        if k.ndim == 2:
            return h @ k + w[name + "/bias"]
        wide = np.vstack((np.zeros((1, h.shape[1])), h, np.zeros((2, h.shape[1]))))
        return sum(wide[t:t + len(h)] @ k[t] for t in range(4)) + w[name + "/bias"]

    def block(h, name):
        c = h
        for i in (1, 2):
            c = act(norm(lin(c, f"{name}/lin_{i}"), f"{name}/norm_{i}"))
        c = lin(c, f"{name}/lin_3")
        return act(norm(c + h + c.mean(0), f"{name}/norm_3"))

    def attend(h, m, name):
        out = w[name + "/out/bias"].copy()
        out = np.tile(out, (len(h), 1))
        for head in range(2):
            a, b, c = (s @ w[f"{name}/{p}/kernel"][:, head] + w[f"{name}/{p}/bias"][head] for s, p in ((h, "query"), (m, "key"), (m, "value")))
            s = np.exp(a @ b.T / math.sqrt(a.shape[1]))
            out += s / s.sum(1, keepdims=True) @ c @ w[name + "/out/kernel"][head]
        return norm(h + out, name + "/norm")

    profiles = np.concatenate((x[:360].reshape(6, 60), x[376:].reshape(3, 60))).T
    h = u = v = lin(np.hstack((profiles, np.tile(x[360:376], (60, 1)))), "input")
    for i in range(1, 10, 2):
        h = block(h, f"conv_{i:02d}")
        h = u = attend(h.T, u.T, f"attn_{i:02d}").T
        h = block(h, f"conv_{i + 1:02d}")
        h = v = attend(h, v, f"attn_{i + 1:02d}")
    out = lin(block(h, "ffn"), "output")
    return np.concatenate((out[:, :6].T.ravel(), out[:, 6:].mean(0)))


def test_backtest_matches_numpy(spark):
    n = tenth(FOLDER)
    got = q.snapshot_backtest(spark, FOLDER).orderBy("pos").toPandas()
    inputs = q.flatten_snapshot(spark, FOLDER)
    cells = q.snapshot_tendency(spark, FOLDER).join(inputs, ["year", "month", "day", "second", "cell"]).toPandas()
    raw, y = np.stack(cells["x"]).astype(float), np.stack(cells["y"]).astype(float)
    weight = brute.table(FOLDER, "target_template").iloc[0][L.target_names].to_numpy(float)
    _, v = brute.training_rows(FOLDER)
    mean, scale = brute.statistics(v, n)
    coef, intercept = brute.linear_model(FOLDER)
    with np.errstate(all="ignore"):
        x = brute.standardise(raw, mean[:556], scale[:556])
        bad = ~np.isfinite(x).all(1)
        p = (np.where(np.isfinite(x), x, 0) @ coef.T + intercept) * scale[556:] + mean[556:]
        p[bad] = np.nan
        error = (p - y * weight) ** 2
    rows = np.isfinite(error).sum(0)
    assert list(got["target"]) == L.target_names and list(got["rows"]) == list(rows)
    np.testing.assert_allclose(got["mse_model"].astype(float), np.nanmean(error, 0), rtol=1e-6)
    untouched = [i for i, t in enumerate(L.target_names) if not t.startswith("ptend_q000")]
    assert (got["mse_model"][untouched] == got["mse_corrected"][untouched]).all()
