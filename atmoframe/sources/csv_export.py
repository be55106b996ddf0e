"""Headered CSV exports of the wide tables.

The schema is built from the header: measure columns are double, the keys
keep their types, and Spark checks every file's header against it
(``enforceSchema=false``), so no inference pass reads the data and a file
whose columns are permuted is still read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.sources.tables import pack_measures

#: Spellings of odd numbers; white space, empty strings and quotes in ids are kept, and a missing id is no empty one.
CSV_OPTIONS = {"nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity", "nullValue": "\\N", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
KEY_TYPES = {"row_no": T.LongType(), "sample_id": T.StringType(), "grid_cell": T.IntegerType()}


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (no data is parsed or inferred)."""
    return spark.read.options(**CSV_OPTIONS).option("header", True).csv(path).columns


def export_schema(columns: list[str], layout: Layout = DEFAULT_LAYOUT) -> T.StructType:
    measures = set(layout.names)
    fields = []
    for c in columns:
        if c in KEY_TYPES:
            fields.append(T.StructField(c, KEY_TYPES[c]))
        elif c in measures:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def read_export(spark: SparkSession, path: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The CSV export as typed columns, schema from the header."""
    schema = export_schema(header_columns(spark, path), layout)
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("header", True).option("enforceSchema", False).csv(path))


def read_training_csv(spark: SparkSession, path: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, x, y`` of a training export CSV, columns found by name, null as NaN."""
    return pack_measures(read_export(spark, path, layout), layout)


def write_export(df: DataFrame, path: str) -> None:
    """Write a wide table as a headered CSV with the spellings ``read_export`` expects."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", True).csv(path)
