"""Scoring job: scoring export to corrected predictions in template order.

One narrow stage runs from the scan to the corrections: inputs are packed by
name, standardised with the saved statistics (literal arrays), scored by the
broadcast model once per Arrow batch, destandardised and corrected with the
raw inputs that travel in the same row, so the corrections need no join.
Only attaching the template rows shuffles (an equi-join on ``row_no``); a
template row without a scoring row fails the job inside that join's
projection instead of in a separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.corrections import corrected_values
from atmoframe.operators.scaling import Statistics, destandardize, standardize_inputs
from atmoframe.operators.scoring import LinearModel, linear_scores
from atmoframe.sources.tables import pack_inputs


def scoring_inputs(score: DataFrame, stats: Statistics, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, x``: standardised inputs, missing values left in place."""
    return standardize_inputs(pack_inputs(score, layout), stats)


def scored(score: DataFrame, stats: Statistics, model: LinearModel, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, raw, pred``: raw inputs beside the standardised predictions."""
    packed = pack_inputs(score, layout).withColumnRenamed("x", "raw")
    standard = standardize_inputs(packed.withColumn("x", F.col("raw")), stats)
    return linear_scores(standard, model).select("row_no", "sample_id", "raw", "pred")


def physical_predictions(score: DataFrame, stats: Statistics, model: LinearModel,
                         layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, raw, p``: predictions in physical units (weights not divided out)."""
    return destandardize(scored(score, stats, model, layout).withColumnRenamed("pred", "p"), stats)


def corrected_predictions(score: DataFrame, stats: Statistics, model: LinearModel,
                          layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, raw, p, value``: predictions before and after both corrections."""
    phys = physical_predictions(score, stats, model, layout)
    return phys.withColumn("value", corrected_values(F.col("p"), F.col("raw"), layout))


def corrected_scores(rows: DataFrame, stats: Statistics, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows with ``raw`` inputs and standardised ``pred``, plus ``p`` in physical units and the corrected ``value``."""
    physical = destandardize(rows.withColumnRenamed("pred", "p"), stats)
    return physical.withColumn("value", corrected_values(F.col("p"), F.col("raw"), layout))


def in_template_order(template: DataFrame, predictions: DataFrame) -> DataFrame:
    """``row_no, sample_id, value``: one row per template row, joined on ``row_no``.

    A template row with no scoring row stops the job.
    """
    joined = template.select("row_no", "sample_id").join(
        predictions.select("row_no", F.lit(True).alias("_hit"), "value"), "row_no", "left")
    value = F.when(F.col("_hit").isNotNull(), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("template row "), F.col("row_no").cast("string"),
                               F.lit(" has no scoring row"))))
    return joined.select("row_no", "sample_id", value.alias("value"))


def align_predictions(score: DataFrame, template: DataFrame) -> DataFrame:
    """``row_no, sample_id, score_row_no, same_position`` for every template row.

    ``score_row_no`` is the scoring row with the same sample id (exact match);
    ``same_position`` says whether matching by position would pick that row.
    """
    matched = template.select("row_no", "sample_id").join(
        score.select("sample_id", F.col("row_no").alias("score_row_no")), "sample_id", "left")
    same = F.coalesce(F.col("score_row_no") == F.col("row_no"), F.lit(False))
    return matched.select("row_no", "sample_id", "score_row_no", same.alias("same_position"))
