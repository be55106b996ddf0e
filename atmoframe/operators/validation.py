"""Checks that run before a job touches the data.

``layout_check`` compares the schemas of the wide exports with the layout; it
reads metadata only.  ``scoring_missing_report`` lists scoring rows whose
predictions will be missing because an input is null or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.functions.arrays import is_missing, pack_raw, string_array_lit
from atmoframe.layout import DEFAULT_LAYOUT, Layout

LAYOUT_CHECK_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("found", T.StringType()),
])


def expected_columns(table: str, layout: Layout = DEFAULT_LAYOUT) -> dict[str, str]:
    """Column name to Spark type name for each wide export."""
    keys = {"row_no": "bigint", "sample_id": "string"}
    if table == "column_train":
        cols = {**keys, "grid_cell": "int", **{n: "double" for n in layout.names}}
    elif table == "column_score":
        cols = {**keys, "grid_cell": "int", **{n: "double" for n in layout.input_names}}
    elif table == "target_template":
        cols = {**keys, **{n: "double" for n in layout.target_names}}
    else:
        raise ValueError(f"no layout for table {table!r}")
    return cols


def schema_problems(table: str, schema: T.StructType, layout: Layout = DEFAULT_LAYOUT) -> list[tuple]:
    """``(table, column, problem, found)`` for every missing, unexpected or mistyped column."""
    expected = expected_columns(table, layout)
    present = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = []
    for name, typ in expected.items():
        if name not in present:
            out.append((table, name, "missing", None))
        elif present[name] != typ:
            out.append((table, name, "type", present[name]))
    for name in present:
        if name not in expected:
            out.append((table, name, "unexpected", None))
    return out


def layout_check(spark: SparkSession, tables: dict[str, DataFrame], layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per schema problem of the given exports; clean tables give no rows."""
    rows = []
    for name, df in tables.items():
        rows.extend(schema_problems(name, df.schema, layout))
    return spark.createDataFrame(rows, LAYOUT_CHECK_SCHEMA)


def require_layout(tables: dict[str, DataFrame], layout: Layout = DEFAULT_LAYOUT) -> None:
    """Stop the calling job when any export does not match the layout."""
    problems = []
    for name, df in tables.items():
        problems.extend(schema_problems(name, df.schema, layout))
    if problems:
        shown = ", ".join(f"{t}.{c}: {p}" + (f" ({f})" if f else "") for t, c, p, f in problems[:10])
        raise ValueError(f"{len(problems)} layout problem(s): {shown}")


def scoring_missing_report(score: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, n_missing, first_missing`` for scoring rows with a null or NaN input."""
    names = string_array_lit(layout.input_names)
    flags = F.transform(pack_raw(layout.input_names), lambda v: is_missing(v))
    with_flags = score.select("row_no", "sample_id", flags.alias("_m"))
    n_missing = F.size(F.filter("_m", lambda b: b)).cast("int")
    first = F.get(names, F.array_position("_m", True).cast("int") - 1)
    return (with_flags.select("row_no", "sample_id", n_missing.alias("n_missing"), first.alias("first_missing"))
            .where(F.col("n_missing") > 0))
