"""Extended statistics, repeated inputs, record files read by several tasks, and ids in CSV files."""

from __future__ import annotations

import glob
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from atmoframe import queries as q
from atmoframe.layout import DEFAULT_LAYOUT as L
from atmoframe.operators.repeats import repeated_inputs
from atmoframe.operators.scaling import Statistics, input_half, target_half
from atmoframe.operators.scoring import LinearModel
from atmoframe.operators.snapshots import files, latest_downloads, usable_files
from atmoframe.operators.training_log import best_model
from atmoframe.sources import csv_export, submission
from atmoframe.streaming.epochs import follow_best_epochs
from atmoframe.streaming.snapshots import (
    current_predictions, quarantined, run_prediction_stream)
from table_folders import data_dir

TIME = ["year", "month", "day", "second"]


def tenth(folder):
    return -(-len(brute.table(folder, "column_train")) // 10)


def snapshot_cells(spark, folder):
    cells = q.snapshot_tendency(spark, folder).join(q.flatten_snapshot(spark, folder), [*TIME, "cell"]).toPandas()
    weight = brute.table(folder, "target_template").sort_values("row_no").iloc[0][L.target_names].to_numpy(float)
    return np.hstack((np.stack(cells["x"]).astype(float), np.stack(cells["y"]).astype(float) * weight))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extended_statistics_equal_one_pass(spark, scale, tmp_path):
    folder = data_dir(scale)
    _, v = brute.training_rows(folder)
    every = np.vstack((v[tenth(folder):], snapshot_cells(spark, folder)))
    got = q.stats_extend(spark, folder, str(tmp_path / "a")).orderBy("pos").toPandas()
    assert list(got["name"]) == L.names and list(got["n"]) == list((~np.isnan(every)).sum(0))
    mean, scale_ = brute.statistics(every, 0)
    np.testing.assert_allclose(got["mean"].astype(float), mean, rtol=1e-9, atol=1e-20)
    np.testing.assert_allclose(got["scale"].astype(float), scale_, rtol=1e-7, atol=1e-20)
    # A second run on the state of the first adds nothing, and works without reading any snapshot's values.
    again = q.stats_extend(spark, folder, str(tmp_path / "b"), str(tmp_path / "a" / "state")).orderBy("pos").toPandas()
    assert list(again["n"]) == list(got["n"])
    np.testing.assert_allclose(again["mean"].astype(float), got["mean"].astype(float), rtol=1e-12)


def test_repeated_inputs_match_a_plain_search(spark):
    folder = data_dir("sf0.1")
    n, seen = tenth(folder), defaultdict(list)
    train = brute.table(folder, "column_train").sort_values("row_no")
    for i, (row_no, x) in enumerate(zip(train["row_no"], brute.as_matrix(train, L.input_names))):
        seen[(np.nan_to_num(x.astype(np.float32), nan=1e30) + 0).tobytes()].append(("valid" if 10 * (i // n) + i % n % 10 < 8 else "train", row_no))
    score = brute.table(folder, "column_score")
    for row_no, x in zip(score["row_no"], brute.as_matrix(score, L.input_names)):
        seen[(np.nan_to_num(x.astype(np.float32), nan=1e30) + 0).tobytes()].append(("score", row_no))
    for x in snapshot_cells(spark, folder)[:, :556]:
        seen[(np.nan_to_num(x.astype(np.float32), nan=1e30) + 0).tobytes()].append(("snapshot", None))
    want = []
    for rows in seen.values():
        if len(rows) > 1:
            k = {s: sum(r[0] == s for r in rows) for s in ("train", "valid", "score", "snapshot")}
            want.append((min((r[1] for r in rows if r[0] in ("train", "valid")), default=None),
                         min((r[1] for r in rows if r[0] == "score"), default=None), *k.values(),
                         k["valid"] + k["score"] > 0 and k["train"] + k["snapshot"] > 0))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in q.repeated_inputs(spark, folder).collect()) and want


def test_states_that_are_equal_as_float32(spark):
    # Invented inputs: each pair is one state, though it is spelt in two ways.
    pairs = [([None, 1.0], [float("nan"), 1.0]), ([0.0, 2.0], [-0.0, 2.0]), ([0.1, 3.0], [0.1 + 1e-12, 3.0]), ([-1e-60, 4.0], [0.0, 4.0])]
    rows = [(s, i, x) for i, pair in enumerate(pairs) for s, x in zip(("train", "score"), pair)] + [("valid", 9, [5.0, 5.0])]
    got = repeated_inputs(spark.createDataFrame(rows, "split string, row_no long, x array<double>")).collect()
    assert sorted(tuple(r) for r in got) == [(i, i, 1, 0, 1, 0, True) for i in range(4)]


def test_ids_come_back_from_csv_unchanged(spark, tmp_path):
    # Made-up ids with white space, quotes, separators and no characters at all.
    ids = [" a ", "", None, 'say "x"', '"', "a,b", "\\", "\ttab", "NaN", "plain"]
    rows = spark.createDataFrame([(i, s, [float(i), float("nan")]) for i, s in enumerate(ids)], "row_no long, sample_id string, value array<double>")
    path = submission.write_csv(rows, ["p", "q"], ["q", "p"], str(tmp_path))
    got = submission.read_csv(spark, path).where("target = 'p'").orderBy("line").collect()
    assert [(r["sample_id"], r["value"]) for r in got] == [(s, float(i)) for i, s in enumerate(ids)]
    csv_export.write_export(rows.select("sample_id", "row_no"), str(tmp_path / "export"))
    back = csv_export.read_export(spark, str(tmp_path / "export")).orderBy("row_no").collect()
    assert [r["sample_id"] for r in back] == ids


def test_reports_have_their_rows_without_data(spark, tmp_path):
    from atmoframe.operators.scoring import per_target_mse
    from atmoframe.operators.shards import steps_per_epoch

    none = spark.createDataFrame([], "pred array<double>, y array<double>")
    assert [tuple(r) for r in per_target_mse(none, ["a", "b"]).orderBy("pos").collect()] == [(0, "a", 0, None), (1, "b", 0, None)]
    counts = steps_per_epoch(spark.createDataFrame([], "shard int, rows bigint")).collect()
    assert sorted(tuple(r) for r in counts) == [(p, 0, 0, 0, 0) for p in ("12files", "additional", "kaggle")]


def test_halves_of_the_statistics_table(spark):
    table = q.stats_table(spark, data_dir("odd"), 7)
    inputs, targets = (half(table).orderBy("pos").collect() for half in (input_half, target_half))
    assert [r["name"] for r in inputs] == L.input_names and [r["name"] for r in targets] == L.target_names
    assert [r["pos"] for r in targets] == list(range(len(targets)))


def test_incomplete_input_files_are_quarantined_until_they_land_whole(spark, tmp_path):
    folder, landing = data_dir("odd"), str(tmp_path / "landing")
    rows = latest_downloads(spark.read.parquet(folder + "/snapshot_vars.parquet")).where("kind = 'mli'")
    whole = usable_files(files(rows)).select("path").orderBy("path").first()["path"]
    one = rows.where(F.col("path") == whole)
    stats = Statistics.from_table(q.stats_table(spark, folder, 7))
    model = LinearModel.from_table(spark.read.parquet(folder + "/linear_model.parquet"), L.n_inputs)
    # The file lands without one of its variables, and is downloaded again an hour later.
    for part, cells in ((one.where("var_name <> 'state_t'"), 0), (one.withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 HOUR")), 384)):
        part.coalesce(1).write.mode("append").parquet(landing)
        table = run_prediction_stream(spark, landing, str(tmp_path / "work"), str(tmp_path / "checkpoint"), stats, model)
        assert current_predictions(spark, table).count() == cells
        assert [r["status"] for r in quarantined(spark, table).collect()] == ([] if cells else ["incomplete_input"])


def test_many_small_files_make_one_batch(spark, tmp_path):
    log, landing, best = spark.read.parquet(data_dir("sf0.001") + "/epoch_log.parquet"), str(tmp_path / "log"), str(tmp_path / "best")
    log.repartition(6).write.parquet(landing)
    found = follow_best_epochs(spark, landing, best, str(tmp_path / "checkpoint"))
    assert sorted(found.collect()) == sorted(best_model(log).collect())
    assert len(glob.glob(best + "/v=*")) == 1
