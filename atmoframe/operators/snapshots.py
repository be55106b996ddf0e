"""Gridded snapshot files to rows of the measure layout.

``snapshot_vars`` holds one row per downloaded file and variable, with the
variable's values flattened level-major (level ``l`` of cell ``c`` is element
``l * cells + c``).  A snapshot is a pair of files for one hour: the input
state (``mli``) and the state one 1,200 s step later plus surface outputs
(``mlo``).

Plan:

1. Latest download per path: a per-path ``max(fetched_at)`` (partial
   aggregate) joined back, then one row per path and variable.  The join's
   hash partitioning on ``path`` already clusters ``(path, var_name)``, so the
   de-duplication adds no shuffle.
2. Files are gathered into one row each: a map of at most the file's variables
   (29), a group whose size is fixed by the file format.
3. Input and output files of a snapshot are joined on the snapshot time.
4. Cells are produced by one ``transform`` over ``0..cells-1`` per file pair,
   then exploded; every per-cell value is an array lookup, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmoframe.functions.arrays import product_of
from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.shards import snapshot_shard

TIME_KEYS = ["year", "month", "day", "second"]
FILE_KEYS = ["path", "kind", *TIME_KEYS]


def mli_variables(layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    """Variables an input file must hold: the 25 input variables in layout order."""
    return list(layout.input_profiles_head) + list(layout.input_scalars) + list(layout.input_profiles_tail)


def mlo_variables(layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    """Variables an output file must hold: the state profiles and the surface outputs."""
    return list(layout.input_profiles_head) + list(layout.target_scalars)


def needed_variables(kind: str, layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    return mli_variables(layout) if kind == "mli" else mlo_variables(layout)


def is_complete(field_values: Column, dims: Column) -> Column:
    """True when a variable holds as many values as its declared shape; false also if either is null."""
    return F.coalesce(F.size(field_values).cast("long") == product_of(dims), F.lit(False))


def latest_downloads(sv: DataFrame) -> DataFrame:
    """Each path by its latest download only: rows with its greatest fetched_at, one per variable.

    The window partitions by ``path`` alone, so the rows are shuffled once:
    hash partitioning on ``path`` already satisfies the per-variable dedup here
    and the per-file grouping of ``files``.  A partition holds whole files
    (a few dozen variables per download), never a hot key.
    """
    latest = F.max("fetched_at").over(Window.partitionBy("path"))
    return (sv.withColumn("_latest", latest)
            .where(F.col("fetched_at") == F.col("_latest"))
            .drop("_latest")
            .dropDuplicates(["path", "var_name"]))


def files(latest: DataFrame) -> DataFrame:
    """One row per file: its keys, a map variable -> (dims, values, complete) and whether all are complete."""
    entry = F.struct("var_name", F.struct("dims", "field_values",
                                          is_complete(F.col("field_values"), F.col("dims")).alias("ok")))
    return (latest.groupBy(*FILE_KEYS)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("vars"),
                 F.min(is_complete(F.col("field_values"), F.col("dims"))).alias("complete")))


def _has_all(vars_map: Column, names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.element_at(vars_map, F.lit(n))["ok"], F.lit(False))
    return cond


def usable_files(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Files whose every needed variable is present and complete."""
    ok = (F.when(F.col("kind") == "mli", _has_all(F.col("vars"), mli_variables(layout)))
          .when(F.col("kind") == "mlo", _has_all(F.col("vars"), mlo_variables(layout)))
          .otherwise(F.lit(False)))
    return file_rows.where(ok)


# ---- snapshot_scan ---------------------------------------------------------------------------

def scan_cells(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``year, month, day, second, kind, cell, vars``: per complete file and cell, each gridded variable.

    Variables with a value for each cell, or for each level and cell, are kept;
    element ``l * cells + c`` gives level ``l`` of cell ``c``.  Other shapes are left out.
    """
    cells = layout.cells
    shapes = [F.array(F.lit(layout.levels), F.lit(cells)), F.array(F.lit(cells))]
    gridded = F.map_filter("vars", lambda k, v: v["dims"].isin(shapes))

    def at_cell(c: Column) -> Column:
        per_var = F.transform_values(
            gridded,
            lambda k, v: F.transform(
                F.sequence(F.lit(0), (product_of(v["dims"]) / cells).cast("int") - 1),
                lambda lvl: F.get(v["field_values"], lvl * cells + c).cast("double")))
        return F.struct(c.alias("cell"), per_var.alias("vars"))

    per_cell = F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), at_cell)
    return (file_rows.where("complete")
            .select(*TIME_KEYS, "kind", F.explode(per_cell).alias("c"))
            .select(*TIME_KEYS, "kind", "c.cell", "c.vars"))


def quarantined_files(file_rows: DataFrame) -> DataFrame:
    """``path, kind, year, month, day, second, reason``: files with a variable cut short."""
    short = F.map_keys(F.map_filter("vars", lambda k, v: ~v["ok"]))
    return (file_rows.where(~F.col("complete"))
            .select(*FILE_KEYS, F.concat(F.lit("short_variable: "), F.array_join(F.array_sort(short), ",")).alias("reason")))


# ---- pairing ---------------------------------------------------------------------------------

def pair_problems(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``year, month, day, second, problem, var_name``: why a snapshot cannot become examples."""
    # Only the completeness flags travel through the shuffle, not the values.
    flags = file_rows.select(*TIME_KEYS, "kind",
                             F.transform_values("vars", lambda k, v: F.struct(v["ok"].alias("ok"))).alias("vars"))
    per_time = flags.groupBy(*TIME_KEYS).agg(
        F.first(F.when(F.col("kind") == "mli", F.col("vars")), ignorenulls=True).alias("mli"),
        F.first(F.when(F.col("kind") == "mlo", F.col("vars")), ignorenulls=True).alias("mlo"))

    def var_problems(m: Column, names: list[str]) -> Column:
        items = F.array(*[F.struct(
            F.when(~F.map_contains_key(m, F.lit(n)), F.lit("missing_variable"))
            .when(~F.element_at(m, F.lit(n))["ok"], F.lit("short_variable")).alias("problem"),
            F.lit(n).alias("var_name")) for n in names])
        return F.when(m.isNull(), F.array(F.struct(F.lit(None).cast("string").alias("problem"),
                                                   F.lit(None).cast("string").alias("var_name")))).otherwise(items)

    missing_file = F.array(
        F.struct(F.when(F.col("mli").isNull(), F.lit("missing_mli")).alias("problem"),
                 F.lit(None).cast("string").alias("var_name")),
        F.struct(F.when(F.col("mlo").isNull(), F.lit("missing_mlo")).alias("problem"),
                 F.lit(None).cast("string").alias("var_name")))
    all_items = F.concat(missing_file, var_problems(F.col("mli"), mli_variables(layout)),
                         var_problems(F.col("mlo"), mlo_variables(layout)))
    return (per_time.select(*TIME_KEYS, F.explode(F.filter(all_items, lambda e: e["problem"].isNotNull())).alias("p"))
            .select(*TIME_KEYS, "p.problem", "p.var_name"))


def file_pairs(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``year, month, day, second, mli, mlo``: snapshots whose two files are usable."""
    usable = usable_files(file_rows, layout)
    mli = usable.where(F.col("kind") == "mli").select(*TIME_KEYS, F.col("vars").alias("mli"))
    mlo = usable.where(F.col("kind") == "mlo").select(*TIME_KEYS, F.col("vars").alias("mlo"))
    return mli.join(mlo, TIME_KEYS)


def _profile_at(m: Column, var: str, c: Column, levels: int, cells: int) -> Column:
    values = F.element_at(m, F.lit(var))["field_values"]
    return F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda lvl: F.get(values, lvl * cells + c).cast("double"))


def _scalar_at(m: Column, var: str, c: Column) -> Column:
    return F.array(F.get(F.element_at(m, F.lit(var))["field_values"], c).cast("double"))


def input_vector(m: Column, c: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The 556 inputs of cell ``c`` of an input file, in layout order."""
    parts = ([_profile_at(m, v, c, layout.levels, layout.cells) for v in layout.input_profiles_head]
             + [_scalar_at(m, v, c) for v in layout.input_scalars]
             + [_profile_at(m, v, c, layout.levels, layout.cells) for v in layout.input_profiles_tail])
    return F.concat(*parts)


def target_vector(mli: Column, mlo: Column, c: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The 368 raw targets of cell ``c``: state tendencies over one step, then the surface outputs."""
    step = layout.step_seconds
    parts = []
    for var in layout.input_profiles_head:
        after = _profile_at(mlo, var, c, layout.levels, layout.cells)
        before = _profile_at(mli, var, c, layout.levels, layout.cells)
        parts.append(F.zip_with(after, before, lambda a, b: (a - b) / step))
    parts += [_scalar_at(mlo, v, c) for v in layout.target_scalars]
    return F.concat(*parts)


def pair_cells(pairs: DataFrame, layout: Layout = DEFAULT_LAYOUT, with_x: bool = True,
               with_y: bool = True) -> DataFrame:
    """``year, month, day, second, cell[, x][, y]``: one row per snapshot pair and cell, raw doubles."""
    def at_cell(c: Column) -> Column:
        fields = [c.alias("cell")]
        if with_x:
            fields.append(input_vector(F.col("mli"), c, layout).alias("x"))
        if with_y:
            fields.append(target_vector(F.col("mli"), F.col("mlo"), c, layout).alias("y"))
        return F.struct(*fields)

    per_cell = F.transform(F.sequence(F.lit(0), F.lit(layout.cells - 1)), at_cell)
    cols = ["c.cell"] + (["c.x"] if with_x else []) + (["c.y"] if with_y else [])
    return (pairs.select(*TIME_KEYS, F.explode(per_cell).alias("c"))
            .select(*TIME_KEYS, *cols))


def input_file_cells(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``year, month, day, second, cell, x`` for every usable input file (paired or not)."""
    mli = usable_files(file_rows, layout).where(F.col("kind") == "mli").select(*TIME_KEYS, F.col("vars").alias("mli"))
    per_cell = F.transform(F.sequence(F.lit(0), F.lit(layout.cells - 1)),
                           lambda c: F.struct(c.alias("cell"), input_vector(F.col("mli"), c, layout).alias("x")))
    return mli.select(*TIME_KEYS, F.explode(per_cell).alias("c")).select(*TIME_KEYS, "c.cell", "c.x")


def with_snapshot_shard(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return df.withColumn("shard", snapshot_shard(F.col("year"), F.col("month"), F.col("day"),
                                                 F.col("second"), F.col("cell"), layout.cells))


# ---- manifest ----------------------------------------------------------------------------

MANIFEST_FIRST = (3, 1, 1)
MANIFEST_LAST = (9, 1, 31)


def snapshot_manifest(spark: SparkSession, first: tuple[int, int, int] = MANIFEST_FIRST,
                      last: tuple[int, int, int] = MANIFEST_LAST) -> DataFrame:
    """``path, kind, year, month, day, second``: every hourly file of a 365-day calendar.

    29 February is left out.  The manifest's size is fixed by the calendar
    (53,304 hours, two files each) and is generated by Spark, day by day.
    """
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(first[0]), F.lit(first[1]), F.lit(first[2])),
        F.make_date(F.lit(last[0]), F.lit(last[1]), F.lit(last[2])))).alias("d"))
    days = days.where(~((F.month("d") == 2) & (F.dayofmonth("d") == 29)))
    hours = days.select(F.year("d").alias("year"), F.month("d").alias("month"), F.dayofmonth("d").alias("day"),
                        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    kinds = hours.select("*", F.explode(F.array(F.lit("mli"), F.lit("mlo"))).alias("kind"))
    second = (F.col("hour") * 3600).cast("int")
    path = F.format_string("train/%04d-%02d/colsim.%s.%04d-%02d-%02d-%05d.nc",
                           F.col("year"), F.col("month"), F.col("kind"), F.col("year"), F.col("month"),
                           F.col("day"), second)
    return kinds.select(path.alias("path"), "kind", F.col("year").cast("int"), F.col("month").cast("int"),
                        F.col("day").cast("int"), second.alias("second"))


def present_files(file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Paths whose latest download holds every needed variable, complete."""
    return usable_files(file_rows, layout).select("path")


def missing_files(manifest: DataFrame, file_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Manifest files not yet downloaded complete."""
    return manifest.join(present_files(file_rows, layout), "path", "left_anti")
