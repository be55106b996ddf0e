"""Brute-force NumPy versions of the preparation and scoring jobs, written for clarity, not speed."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from atmoframe.layout import DEFAULT_LAYOUT as L


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def as_matrix(df: pd.DataFrame, names: list[str]) -> np.ndarray:
    """Named columns as float64, null read as NaN."""
    return df[names].astype("float64").to_numpy(na_value=np.nan)


def weights(folder: str) -> np.ndarray:
    tmpl = table(folder, "target_template").sort_values("row_no")
    return as_matrix(tmpl.iloc[:1], L.target_names)[0]


def training_rows(folder: str) -> tuple[np.ndarray, np.ndarray]:
    """``row_no`` in export order and the 924 weighted measures of each row."""
    train = table(folder, "column_train").sort_values("row_no").reset_index(drop=True)
    v = np.concatenate([as_matrix(train, L.input_names), as_matrix(train, L.target_names) * weights(folder)], axis=1)
    return train["row_no"].to_numpy(), v


def statistics(v: np.ndarray, n_holdout: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and scale per position over the rows at rank >= n_holdout."""
    used = v[n_holdout:]
    mean = np.full(v.shape[1], np.nan)
    std = np.full(v.shape[1], np.nan)
    for j in range(v.shape[1]):
        col = used[:, j]
        col = col[~np.isnan(col)]
        if len(col) == 0:
            continue
        with np.errstate(all="ignore"):
            mean[j] = col.mean()
            if len(col) >= 2:
                std[j] = col.std(ddof=1) if np.isfinite(col).all() else np.nan
        if len(col) >= 2 and np.isfinite(col).all() and (col == col[0]).all():
            mean[j], std[j] = col[0], 0.0
    scale = std.copy()
    for j in range(v.shape[1]):
        if np.isnan(std[j]):
            continue
        if j < 360:
            scale[j] = max(std[j], 1e-6)
        elif 376 <= j < 556:
            scale[j] = max(std[j], 1e-7)
    scale[688:705] = 1e-10
    return mean, scale


def standardise(v: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return (v - mean) / scale


def examples(folder: str, n_holdout: int) -> pd.DataFrame:
    """The preparation job's output: row_no, shard, x and y as float32 arrays."""
    row_no, v = training_rows(folder)
    mean, scale = statistics(v, n_holdout)
    z = np.nan_to_num(standardise(v, mean, scale), nan=0.0, posinf=np.inf, neginf=-np.inf)
    with np.errstate(over="ignore"):
        z32 = z.astype(np.float32)
    i = np.arange(len(row_no))
    shard = 10 * (i // n_holdout) + (i % n_holdout) % 10
    return pd.DataFrame({"row_no": row_no, "shard": shard,
                         "x": list(z32[:, :556]), "y": list(z32[:, 556:])})


def linear_model(folder: str) -> tuple[np.ndarray, np.ndarray]:
    m = table(folder, "linear_model").sort_values("pos")
    coef = np.stack([np.asarray(c, dtype=np.float64) for c in m["coef"]])
    return coef, m["intercept"].astype("float64").fillna(0.0).to_numpy()


def predictions(folder: str, n_holdout: int) -> pd.DataFrame:
    """The scoring job's corrected predictions, one row per template row and target."""
    _, v = training_rows(folder)
    mean, scale = statistics(v, n_holdout)
    score = table(folder, "column_score")
    raw = as_matrix(score, L.input_names)
    xs = standardise(raw, mean[:556], scale[:556])
    coef, intercept = linear_model(folder)
    with np.errstate(all="ignore"):
        s = np.array([[intercept[j] + np.sum(coef[j] * xs[r]) for j in range(368)] for r in range(len(raw))])
        p = s * scale[556:] + mean[556:]
    out = p.copy()
    names = L.target_names
    inputs = L.input_names
    for j, name in enumerate(names):
        var, _, level = name.rpartition("_")
        if var not in ("ptend_q0001", "ptend_q0002", "ptend_q0003"):
            continue
        q = raw[:, inputs.index(f"state_{var[len('ptend_'):]}_{level}")]
        with np.errstate(all="ignore"):
            if var == "ptend_q0002" and 12 <= int(level) <= 27:
                out[:, j] = -q / 1200
            r = np.where(p[:, j] == 0, 0.0, q / p[:, j])
            hit = (r > -1200) & (r < 0)
            out[hit, j] = -q[hit] / 1200
    by_row = dict(zip(score["row_no"], range(len(score))))
    tmpl = table(folder, "target_template")
    rows = []
    for rn, sid in zip(tmpl["row_no"], tmpl["sample_id"]):
        k = by_row[rn]
        rows.extend((int(rn), sid, names[j], float(out[k, j])) for j in range(368))
    return pd.DataFrame(rows, columns=["row_no", "sample_id", "target", "value"], dtype=object)
