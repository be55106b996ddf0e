"""Positions, permutations, mergeable moments and factors against plain calculations, over numbers made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from atmoframe.functions.permutation import permuted
from atmoframe.operators.least_squares import factors, solve_all
from atmoframe.operators.moments import gather_moments, merge_moments
from atmoframe.operators.ordinal import with_position
from table_folders import data_dir

FOLDER = data_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [range(100_000), random.Random(1).sample(range(-70_000, 200_000), 90_000),
                                  [10 ** 9 * i for i in range(40)], [7], []], ids=["dense", "gaps", "sparse", "one", "none"])
def test_positions_of_any_keys(spark, keys):
    shuffled = random.Random(2).sample(list(keys), len(keys))
    got = with_position(spark.createDataFrame([(k,) for k in shuffled], "k long").repartition(5), "k").collect()
    assert {r["k"]: r["ordinal"] for r in got} == {k: i for i, k in enumerate(sorted(keys))} and len(got) == len(keys)


def test_repeated_keys_still_get_a_position_each(spark):
    got = with_position(spark.createDataFrame([(k,) for k in (5, 3, 5, 9)], "k long"), "k").orderBy("ordinal").collect()
    assert [(r["k"], r["ordinal"]) for r in got] == [(3, 0), (5, 1), (5, 2), (9, 3)]


def test_wide_rows_stay_in_place(spark):
    rows = with_position(spark.read.parquet(FOLDER + "/column_train.parquet"), "row_no")
    assert "hashpartitioning" not in plan(rows) and "rangepartitioning" not in plan(rows).replace("SinglePartition", "")


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 100, 1000, 4097, 60_000])
def test_permutations_take_every_place_once(spark, n):
    places = spark.range(n).select(permuted(F.col("id"), n, 42, 1).alias("a"), permuted(F.col("id"), n, 42, 2).alias("b")).toPandas()
    assert sorted(places["a"]) == sorted(places["b"]) == list(range(n))
    assert n < 10 or list(places["a"]) != list(places["b"])


def test_moments_add_up_in_any_portions(spark):
    draw = np.random.default_rng(5)
    v = draw.normal(1e5, 1e-2, (500, 6))
    v[:, 1], v[::7, 2], v[3, 3], v[:, 4] = 8.5, np.nan, np.inf, np.nan
    rows = spark.createDataFrame([(i, r[:4].tolist(), r[4:].tolist()) for i, r in enumerate(v)], "i int, x array<double>, y array<double>")
    some = [gather_moments(rows.where(c).repartition(3), F.lit(c)) for c in ("i < 20", "i >= 20 AND i < 300", "i >= 300")]
    got = {r["pos"]: r for r in merge_moments(some[2].unionByName(some[0]).unionByName(some[1]), ["pos"]).collect()}
    assert sorted(got) == [0, 1, 2, 3, 5]
    for j in (0, 1, 2, 5):
        used = v[~np.isnan(v[:, j]), j]
        assert (got[j]["n"], got[j]["min"], got[j]["max"]) == (len(used), used.min(), used.max())
        assert got[j]["mean"] == pytest.approx(used.mean(), rel=1e-14)
        assert got[j]["m2"] == pytest.approx(np.square(used - used.mean()).sum(), rel=1e-6, abs=1e-12)
    assert got[3]["mean"] == got[3]["max"] == np.inf


def test_nearly_equal_inputs_keep_their_digits(spark):
    draw = np.random.default_rng(6)
    x = np.repeat(draw.normal(size=(300, 2)), 2, axis=1) + draw.normal(size=(300, 4)) * [0, 1e-6, 0, 1e-6]
    y = x @ draw.normal(size=(4, 3)) + draw.normal(size=(300, 3)) * 1e-9 + 5
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x array<double>, y array<double>").repartition(40)
    found = factors(rows, 4, 3)[0]
    assert found.rows == 300
    weights = np.array(solve_all(spark, [(found, 1e-20)]).first()["lines"])
    want = np.linalg.lstsq(np.hstack((x, np.ones((300, 1)))), y, rcond=None)[0]
    np.testing.assert_allclose(weights, want, rtol=1e-6)
