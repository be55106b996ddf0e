"""Each job's whole result against a plain NumPy or pandas calculation from the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from atmoframe import queries as q
from atmoframe.layout import DEFAULT_LAYOUT as L
from table_folders import data_dir

CASES = [("sf0.01", 20), ("odd", 7)]
TIME = ["year", "month", "day", "second"]
TRAINING = {
    "kaggle": set(range(8, 100)), "12files": set(range(8, 20)),
    "additional": {*range(8, 28), *(100 * y + m for y in range(3, 9) for m in range(1, 25)), 901, 902}}
GROUPS = [0, 60, 120, 180, 240, 300, 360, 376, 436, 496, 556, 616, 676, 736, 796, 856, 916, 924]


@pytest.fixture(scope="module", params=CASES, ids=lambda c: c[0])
def case(request):
    return data_dir(request.param[0]), request.param[1]


def stacked(df, column):
    return np.stack([np.array(v, float) for v in df[column]])


def close(got, want, rtol=1e-9, atol=1e-15):
    np.testing.assert_allclose(np.asarray(got, float), np.asarray(want, float), rtol=rtol, atol=atol)


def by_target(df, value):
    """One row for each scoring row and one column for each target."""
    return df.toPandas().pivot(index="row_no", columns="target", values=value)[L.target_names].to_numpy(float)


# ---- scaling and scoring ------------------------------------------------------------------------

def test_standardised_rows(spark, case):
    folder, n = case
    row_no, v = brute.training_rows(folder)
    want = brute.standardise(v, *brute.statistics(v, n))
    got = q.standardize(spark, folder, n).orderBy("row_no").toPandas()
    clean = q.sanitize_float32(spark, folder, n).orderBy("row_no").toPandas()
    assert list(got["row_no"]) == list(clean["row_no"]) == list(row_no)
    close(np.hstack((stacked(got, "x"), stacked(got, "y"))), want, 1e-8, 1e-8)
    with np.errstate(over="ignore"):
        close(np.hstack((stacked(clean, "x"), stacked(clean, "y"))), np.where(np.isnan(want), 0, want).astype(np.float32), 1e-6, 1e-8)


def test_scores_and_corrections(spark, case):
    folder, n = case
    _, v = brute.training_rows(folder)
    mean, scale = brute.statistics(v, n)
    score = brute.table(folder, "column_score").sort_values("row_no")
    raw = brute.as_matrix(score, L.input_names)
    x = brute.standardise(raw, mean[:556], scale[:556])
    coef, intercept = brute.linear_model(folder)
    with np.errstate(all="ignore"):
        pred = np.array([intercept + (coef * row).sum(1) for row in x])
        p = pred * scale[556:] + mean[556:]
        override, clamp, changed = p.copy(), p.copy(), np.zeros(p.shape, bool)
        for k in range(3):
            state, target = slice(60 + 60 * k, 120 + 60 * k), slice(60 + 60 * k, 120 + 60 * k)
            amount = raw[:, state]
            r = np.where(p[:, target] == 0, 0, amount / p[:, target])
            changed[:, target] = (r > -1200) & (r < 0)
            clamp[:, target] = np.where(changed[:, target], -amount / 1200, p[:, target])
        override[:, 132:148] = -raw[:, 132:148] / 1200
    inputs = q.scoring_inputs(spark, folder, n).orderBy("row_no").toPandas()
    assert list(inputs["sample_id"]) == list(score["sample_id"])
    close(stacked(inputs, "x"), x, 1e-8)
    close(by_target(q.batch_score(spark, folder, n), "pred"), pred, 1e-7, 1e-9)
    close(by_target(q.destandardize(spark, folder, n), "p"), p, 1e-7, 1e-16)
    close(by_target(q.tendency_override(spark, folder, n), "value"), override, 1e-7, 1e-16)
    close(by_target(q.depletion_clamp(spark, folder, n), "value"), clamp, 1e-7, 1e-16)
    final = clamp.copy()
    final[:, 132:148] = override[:, 132:148]
    counts = q.correction_counts(spark, folder, n).toPandas().set_index("target").loc[L.target_names[60:240]]
    assert (counts["n_rows"] == len(score)).all()
    assert list(counts["n_override"]) == [len(score) if 132 <= j < 148 else 0 for j in range(60, 240)]
    assert list(counts["n_clamp"]) == list(changed[:, 60:240].sum(0))
    assert list(counts["n_nan"]) == list(np.isnan(final[:, 60:240]).sum(0))


def test_model_errors(spark, case):
    folder, n = case
    ex = brute.examples(folder, n)
    coef, intercept = brute.linear_model(folder)
    with np.errstate(all="ignore"):
        error = np.square(np.array([intercept + (coef * row).sum(1) for row in stacked(ex, "x")]) - stacked(ex, "y"))
    valid = (ex["shard"] < 8).to_numpy()
    train = ex["shard"].isin(TRAINING["kaggle"]).to_numpy()
    got = q.mse_loss(spark, folder, n).toPandas().set_index("split")
    for split, rows in (("valid", valid), ("train", train)):
        assert got.loc[split, "rows"] == rows.sum()
        close(got.loc[split, "mse"], error[rows].mean(), 1e-6)
    each = q.per_target_mse(spark, folder, n).orderBy("pos").toPandas()
    assert list(each["target"]) == L.target_names and set(each["rows"]) == {valid.sum()}
    close(each["mse"], error[valid].mean(0), 1e-6)


def test_folded_outputs(spark, case):
    score = brute.table(case[0], "column_score").sort_values("row_no")
    x = brute.as_matrix(score, L.input_names)
    # Channels are the nine profiles, then the surface values, each the same at all levels.
    profiles = np.concatenate((x[:, :360].reshape(-1, 6, 60), x[:, 376:].reshape(-1, 3, 60), np.repeat(x[:, 360:365, None], 60, 2)), 1)
    got = q.fold_outputs(spark, case[0]).orderBy("row_no").toPandas()
    close(stacked(got, "out"), np.hstack((profiles[:, :6].reshape(len(x), -1), profiles[:, 6:].mean(2))))


def test_submission_file_reads_back(spark, case):
    folder = case[0]
    got = q.submission_write(spark, folder).toPandas()
    names = [c for c in brute.table(folder, "target_template").columns if c not in ("row_no", "sample_id")]
    want = brute.predictions(folder, 1_009_152).pivot(index="row_no", columns="target", values="value")[names]
    ids = brute.table(folder, "target_template").sort_values("row_no")["sample_id"]
    assert list(got.drop_duplicates("line").sort_values("line")["sample_id"]) == list(ids)
    lines = got.pivot(index="line", columns="target", values="value")[names]
    assert list(lines.index) == list(range(1, len(ids) + 1))
    close(lines, want)


# ---- order, batches and pieces --------------------------------------------------------------------


def test_pieces_by_group_and_chunk(spark, case):
    folder, n = case
    ex = brute.examples(folder, n)
    values = np.hstack((stacked(ex, "x"), stacked(ex, "y")))
    got = q.parquet_chunks(spark, folder, n).orderBy("grp", "row_no").toPandas()
    assert len(got) == 17 * len(ex)
    for g, part in got.groupby("grp"):
        assert list(part["row_no"]) == list(ex["row_no"]) and list(part["chunk"]) == [i // n for i in range(len(ex))]
        close(stacked(part, "group_values"), values[:, GROUPS[g]:GROUPS[g + 1]], 1e-6, 1e-8)


# ---- snapshots ----------------------------------------------------------------------------------

def downloads(folder):
    """Each path's latest download: its key and its variables, each with shape, values and whether they fit."""
    rows = brute.table(folder, "snapshot_vars")
    rows = rows[rows["fetched_at"] == rows.groupby("path")["fetched_at"].transform("max")].drop_duplicates(["path", "var_name"])
    fits = lambda r: r.field_values is not None and len(r.field_values) == np.prod(r.dims)
    return {path: ((*map(int, f.iloc[0][TIME]), f.iloc[0]["kind"]), {
        r.var_name: (list(r.dims), np.asarray(r.field_values, float), fits(r)) for r in f.itertuples()})
        for path, f in rows.groupby("path")}


def needed():
    """The variables that an input file and an output file must hold."""
    profiles = ["state_t", "state_q0001", "state_q0002", "state_q0003", "state_u", "state_v"]
    inputs = list(dict.fromkeys(c if c in L.input_names[360:376] else c.rpartition("_")[0] for c in L.input_names))
    return {"mli": inputs, "mlo": profiles + [f"cam_out_{x}" for x in "NETSW FLWDS PRECSC PRECC SOLS SOLL SOLSD SOLLD".split()]}


def pairs(folder):
    """Inputs and raw targets of all cells of every snapshot with two files whose needed variables are whole."""
    inputs, outputs = needed().values()
    profiles = outputs[:6]
    files = {key: vs for key, vs in downloads(folder).values()}

    def cells(vs, names):
        return np.hstack([vs[x][1].reshape(-1, 384).T for x in names])

    whole = lambda vs, names: all(x in vs and vs[x][2] for x in names)
    found = {}
    for (*time, kind), vs in files.items():
        other = files.get((*time, "mlo"))
        if kind == "mli" and other and whole(vs, inputs) and whole(other, outputs):
            y = cells(other, outputs)
            y[:, :360] = (y[:, :360] - cells(vs, profiles)) / 1200
            found[tuple(time)] = cells(vs, inputs), y
    return found


def snapshot_shards(folder):
    return np.concatenate([100 * y + 2 * (m - 1) + (((d - 1) * 24 + s // 3600) * 384 + np.arange(384)) % 2 + 1
                           for y, m, d, s in pairs(folder)] or [np.zeros(0, int)])


def check_reports(spark, folder):
    """Compare both reports of unusable files with a plain search, and return the problems."""
    files, problems, whole = {}, set(), set()
    for path, ((*time, kind), vs) in downloads(folder).items():
        files.setdefault(tuple(time), {})[kind] = vs
        if all(x in vs and vs[x][2] for x in needed()[kind]):
            whole.add(path)
    for time, kinds in files.items():
        for kind, names in needed().items():
            if kind not in kinds:
                problems.add((*time, f"missing_{kind}", None))
                continue
            problems |= {(*time, "missing_variable", x) for x in names if x not in kinds[kind]}
            problems |= {(*time, "short_variable", x) for x in names if x in kinds[kind] and not kinds[kind][x][2]}
    got = [tuple(r) for r in q.snapshot_pair_check(spark, folder).select(*TIME, "problem", "var_name").collect()]
    assert len(got) == len(set(got)) and set(got) == problems
    days = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    calendar = {f"train/{y:04d}-{m:02d}/colsim.{kind}.{y:04d}-{m:02d}-{d:02d}-{h * 3600:05d}.nc"
                for y in range(3, 10) for m in range(1, 13) if y < 9 or m == 1
                for d in range(1, days[m - 1] + 1) for h in range(24) for kind in needed()}
    assert len(calendar) == 2 * 53_304
    missing = [r["path"] for r in q.missing_snapshot_files(spark, folder).select("path").collect()]
    assert len(missing) == len(set(missing)) and set(missing) == calendar - whole
    return problems


def test_unusable_snapshots_are_reported(spark, case):
    check_reports(spark, case[0])


def test_every_kind_of_unusable_snapshot(spark, tmp_path):
    """Damage made up for the test: variables that are absent, cut short or null, and an absent file."""
    rows = spark.read.parquet(data_dir("sf0.001") + "/snapshot_vars.parquet")
    time = min(pairs(data_dir("sf0.001")))
    here = F.array(*TIME) == F.array(*map(F.lit, time))
    damaged = lambda name: here & (F.col("kind") == "mli") & (F.col("var_name") == name)
    values = F.when(damaged("state_u"), F.slice("field_values", 1, 5)).when(~damaged("state_v"), F.col("field_values"))
    changed = rows.where(~damaged("state_t")).withColumn("field_values", values)
    for name, kept in (("variables", F.lit(True)), ("file", ~(here & (F.col("kind") == "mlo")))):
        changed.where(kept).write.parquet(str(tmp_path / name / "snapshot_vars.parquet"))
    absent = {(*time, "missing_variable", "state_t"), (*time, "short_variable", "state_u"), (*time, "short_variable", "state_v")}
    assert absent <= check_reports(spark, str(tmp_path / "variables"))
    assert absent | {(*time, "missing_mlo", None)} <= check_reports(spark, str(tmp_path / "file"))


def test_snapshot_cells(spark, case, tmp_path):
    folder = case[0]
    got = {tuple(r[k] for k in (*TIME, "kind", "cell")): r["vars"] for r in q.snapshot_scan(spark, folder, str(tmp_path)).collect()}
    files = downloads(folder)
    good = {k: vs for k, vs in files.values() if all(v[2] for v in vs.values())}
    assert len(got) == 384 * len(good) > 0
    for key, vs in good.items():
        want = {name: v.reshape(-1, 384) for name, (dims, v, _) in vs.items() if dims and dims[-1] == 384}
        for c in (0, 7, 383):
            assert set(got[*key, c]) == set(want)
            for name, values in got[*key, c].items():
                close(values, want[name][:, c])
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {r["path"] for r in bad} == {p for p, (_, vs) in files.items() if not all(v[2] for v in vs.values())}
    assert all(r["reason"] for r in bad)


def test_new_downloads_replace_stored_ones(spark, case, tmp_path):
    folder = case[0]
    rows = spark.read.parquet(folder + "/snapshot_vars.parquet")
    middle = rows.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    for name, part in (("old", F.col("fetched_at") <= middle), ("new", F.col("fetched_at") > middle)):
        rows.where(part).write.parquet(str(tmp_path / name / "snapshot_vars.parquet"))
    stored = str(tmp_path / "stored")
    q.snapshot_latest(spark, str(tmp_path / "old")).write.parquet(stored)
    got = q.snapshot_latest(spark, str(tmp_path / "new"), stored).collect()
    want = downloads(folder)
    assert len(got) == sum(len(vs) for _, vs in want.values())
    for r in got:
        close(r["field_values"], want[r["path"]][1][r["var_name"]][1])


# ---- record files ---------------------------------------------------------------------------------
