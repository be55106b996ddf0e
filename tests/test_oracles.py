"""Queries compared with DuckDB SQL that states their result, on the small tables and the odd tables."""

from __future__ import annotations

import pytest

from atmoframe import queries as q
from atmoframe import sql
from compare import assert_same, duckdb_frame, spark_frame
from table_folders import data_dir, duck

CASES = [
    ("weight_vector", q.weight_vector, sql.WEIGHT_VECTOR, ["pos"]),
    ("layout_check", q.layout_check, sql.LAYOUT_CHECK, ["table", "column"]),
    ("best_model", q.best_model, sql.BEST_MODEL, ["run"]),
    ("epoch_loss_curve", q.epoch_loss_curve, sql.EPOCH_LOSS_CURVE, ["run", "epoch"]),
    ("resume_state", q.resume_state, sql.RESUME_STATE, ["run"]),
    ("row_ordinal", q.row_ordinal, sql.ROW_ORDINAL, ["row_no"]),
    ("align_predictions", q.align_predictions, sql.ALIGN_PREDICTIONS, ["row_no"]),
    ("scoring_missing_report", q.scoring_missing_report, sql.SCORING_MISSING_REPORT, ["row_no"]),
    ("cast_features", q.cast_features, sql.CAST_FEATURES, ["row_no"]),
    ("column_groups", q.column_groups, sql.COLUMN_GROUPS, ["row_no", "grp"]),
    ("stitch_groups", q.stitch_groups, sql.STITCH_GROUPS, ["row_no"]),
    ("split_xy", q.split_xy, sql.SPLIT_XY, ["row_no"]),
    ("unpack_levels", q.unpack_levels, sql.UNPACK_LEVELS, ["row_no", "name"]),
    ("to_level_sequence", q.to_level_sequence, sql.TO_LEVEL_SEQUENCE, ["row_no"]),
    ("weight_targets", q.weight_targets, sql.WEIGHT_TARGETS, ["row_no"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,query,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, fn, query, keys):
    folder = data_dir(scale)
    assert_same(spark_frame(fn(spark, folder)), duckdb_frame(duck(folder), query), keys)


# Small hold-outs so that the statistics use real rows, including the odd rows.
@pytest.mark.parametrize("scale,n", [("sf0.01", 20), ("odd", 7), ("sf0.01", 1_009_152)])
def test_statistics_match_sql(spark, scale, n):
    folder = data_dir(scale)
    con = duck(folder)
    assert_same(spark_frame(q.column_stats(spark, folder, n)), duckdb_frame(con, sql.column_stats_sql(n)), ["pos"],
                rtol=1e-9, atol=1e-15)
    assert_same(spark_frame(q.stats_table(spark, folder, n)), duckdb_frame(con, sql.stats_table_sql(n)), ["pos"],
                rtol=1e-9, atol=1e-15)
    assert_same(spark_frame(q.scale_policy(spark, folder, n)), duckdb_frame(con, sql.scale_policy_sql(n)), ["pos"],
                rtol=1e-9, atol=1e-15)


@pytest.mark.parametrize("n", [7, 1_009_152])
def test_row_positions_match_sql(spark, n):
    folder = data_dir("odd")
    con = duck(folder)
    assert_same(spark_frame(q.chunk_rows(spark, folder, n)), duckdb_frame(con, sql.chunk_rows_sql(n)), ["row_no"])
    assert_same(spark_frame(q.round_robin_shard(spark, folder, n)), duckdb_frame(con, sql.round_robin_shard_sql(n)),
                ["row_no"])
    assert_same(spark_frame(q.shard_sizes(spark, folder, n)), duckdb_frame(con, sql.shard_sizes_sql(n)), ["shard"])
    assert_same(spark_frame(q.holdout_filter(spark, folder, n)), duckdb_frame(con, sql.holdout_filter_sql(n)),
                ["row_no"])
