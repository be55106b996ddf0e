"""The folders of test tables, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("column_train", "column_score", "target_template", "epoch_log", "snapshot_vars", "linear_model"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con
