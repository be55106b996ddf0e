"""The join for keys that many rows share."""

from __future__ import annotations

from atmoframe.llm import joins


def test_frequent_rare_and_missing_keys(spark, monkeypatch):
    """Every row comes back once, with its key's values if there are any, however frequent the key is."""
    keys = ["hot"] * 60 + ["warm"] * 5 + [f"k{i}" for i in range(20)] + [None] * 7 + ["unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    keyed = spark.createDataFrame([(k, keys.count(k), k.upper()) for k in sorted({*keys} - {None, "unknown"})],
                                  "key string, n long, name string")
    for share in (4, 10_000):  # only the hot key is frequent, or all are
        monkeypatch.setattr(joins, "SHARE", share)
        got = joins.join_by_key(rows, keyed, "key", "n").select("id", "key", "name").orderBy("id").collect()
        assert [tuple(r) for r in got] == [
            (i, k, None if k in (None, "unknown") else k.upper()) for i, k in enumerate(keys)]
    empty = joins.join_by_key(rows, keyed.limit(0), "key", "n").collect()
    assert len(empty) == len(keys) and {r["name"] for r in empty} == {None}
