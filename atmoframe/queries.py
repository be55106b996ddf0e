"""Runnable jobs over a folder of tables, one function per job.

Each function takes a ``SparkSession`` and the folder that holds the Parquet
tables (``column_train``, ``column_score``, ``target_template``,
``snapshot_vars``, ``linear_model``, ``epoch_log``) and returns a DataFrame.
Jobs that must write (the preparation, ingest and scoring jobs, the record
files, the model) write under the session's checkpoint folder; see
``atmoframe.workspace``.  The preparation and ingest outputs are made once per
Spark application and folder and then read by every job that needs examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.functions.arrays import is_missing, pack, pack_raw
from atmoframe.layout import DEFAULT_LAYOUT as L
from atmoframe.operators import reshape, shards, snapshots, training_log
from atmoframe.operators.corrections import clamp_values, correction_flags, override_values
from atmoframe.operators.ordinal import with_position
from atmoframe.operators.repeats import repeated_inputs as repeated_inputs_of
from atmoframe.operators.scaling import (
    DEFAULT_HOLDOUT,
    Statistics,
    destandardize as destandardize_rows,
    holdout_rows,
    sanitize_float32 as sanitize_rows,
    scale_policy as scale_policy_of,
    standardize as standardize_rows,
    standardize_inputs,
    weight_targets as weigh_targets,
)
from atmoframe.operators.scoring import LinearModel, linear_scores, mse_by
from atmoframe.operators.scoring import per_target_mse as per_target_mse_of
from atmoframe.operators.validation import layout_check as layout_check_of
from atmoframe.operators.validation import scoring_missing_report as scoring_missing_report_of
from atmoframe.plans.extend import extend_statistics
from atmoframe.plans.fit import fit_and_validate as fit_and_validate_run
from atmoframe.plans.fit import fit_regressor as fit_regressor_run
from atmoframe.plans.fit import model_search as model_search_run
from atmoframe.plans.predict import (
    align_predictions as align_predictions_of,
    corrected_predictions,
    corrected_scores,
    in_template_order,
    physical_predictions,
    scored,
)
from atmoframe.plans.prepare import prepared, weighted_measures
from atmoframe.sources import chunks, submission
from atmoframe.sources.tables import pack_inputs, pack_measures, read_table, target_weights as weights_of, weight_vector as weight_vector_of
from atmoframe.workspace import join_path, new_folder


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _stats(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> Statistics:
    return Statistics.from_table(prepared(spark, folder, n_holdout).stats(spark), L)


def _model(spark: SparkSession, folder: str, model_path: str | None = None) -> LinearModel:
    """The folder's linear model, or the one that a fit or a training run saved."""
    table = spark.read.parquet(model_path) if model_path else _t(spark, folder, "linear_model")
    return LinearModel.from_table(table, L.n_inputs)


def _ordinals(spark: SparkSession, folder: str, cols: tuple[str, ...] = ("row_no",)) -> DataFrame:
    return with_position(_t(spark, folder, "column_train").select(*cols), "row_no")


# ---- statistics and scaling ------------------------------------------------------------------

def stats_table(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Per-position mean and scale of the 924 measures, saved by the preparation job."""
    return prepared(spark, folder, n_holdout).stats(spark).select(
        "pos", "name", "role", "grp", "level", "n", "mean", "std", "scale")


def column_stats(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Count, mean, std, min and max of every weighted measure outside the hold-out."""
    return prepared(spark, folder, n_holdout).column_stats(spark).select(
        "pos", "name", "n", "mean", "std", "min", "max")


def scale_policy(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """The divisor of each position after the group floors and the fixed override."""
    return scale_policy_of(prepared(spark, folder, n_holdout).column_stats(spark), L)


def holdout_filter(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Training rows after the first N rows of the export: the rows the statistics use."""
    rows = _ordinals(spark, folder, ("row_no", "sample_id", "grid_cell"))
    return holdout_rows(rows, n_holdout).select("row_no", "sample_id", "grid_cell")


def weight_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Target names and weights from the first template row."""
    return weight_vector_of(_t(spark, folder, "target_template"))


def weight_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Training targets multiplied by their template weights."""
    return weighted_measures(_t(spark, folder, "column_train"), _t(spark, folder, "target_template"), L).select(
        "row_no", "y")


def standardize(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Training rows standardised with the saved statistics, before any cleaning."""
    rows = weighted_measures(_t(spark, folder, "column_train"), _t(spark, folder, "target_template"), L)
    return standardize_rows(rows, _stats(spark, folder, n_holdout)).select("row_no", "x", "y")


def sanitize_float32(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Standardised rows with missing values set to 0, narrowed to float32."""
    return sanitize_rows(standardize(spark, folder, n_holdout))


# ---- preparation and row order ---------------------------------------------------------------

def prepare_table(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Standardised float32 examples numbered by shard (the preparation job's output)."""
    return prepared(spark, folder, n_holdout).examples(spark)


def row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's dense 0-based position in export order."""
    return _ordinals(spark, folder).select("row_no", "ordinal")


def chunk_rows(spark: SparkSession, folder: str, n: int = DEFAULT_HOLDOUT, limit: int | None = None) -> DataFrame:
    """Training rows cut into consecutive chunks of N rows."""
    out = _ordinals(spark, folder).select("row_no", shards.chunk_of(F.col("ordinal"), n).alias("chunk"))
    return out if limit is None else out.where(F.col("chunk") < limit)


def round_robin_shard(spark: SparkSession, folder: str, n: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Rows of each chunk dealt into ten shards in turn, with their place in the shard."""
    i = F.col("ordinal")
    return _ordinals(spark, folder).select("row_no", shards.table_shard(i, n).alias("shard"),
                                           shards.table_shard_position(i, n).alias("position"))


def shard_sizes(spark: SparkSession, folder: str, n: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Rows per table shard and the export positions they span."""
    dealt = round_robin_shard(spark, folder, n)
    return dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row_no"),
                                      F.max("row_no").alias("last_row_no"))


def _table_shard_rows(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    return shards.shard_counts(prepared(spark, folder, n_holdout).examples(spark))


def exclude_shards(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Table shards outside the validation shards, with their example counts."""
    return shards.exclude_validation(_table_shard_rows(spark, folder, n_holdout)).select(
        F.col("shard").cast("int"), F.col("rows").cast("long"))


# ---- reshaping -----------------------------------------------------------------------------

def column_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 column groups of every training row, each packed into an array."""
    rows = _t(spark, folder, "column_train").select("row_no", pack_raw(L.names).alias("v"))
    return reshape.column_groups(rows, "v", L)


def stitch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Column-group pieces reassembled into whole 924-value rows."""
    return reshape.stitch_groups(column_groups(spark, folder), L)


def split_xy(spark: SparkSession, folder: str) -> DataFrame:
    """Whole measure vectors cut into 556 inputs and 368 targets."""
    return reshape.split_xy(stitch_groups(spark, folder), "v", L)


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring inputs as one double array beside the sample id."""
    return pack_inputs(_t(spark, folder, "column_score"), L)


def to_level_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring inputs as 60 levels by 25 channels."""
    return cast_features(spark, folder).select("row_no", reshape.level_sequence(F.col("x"), L).alias("seq"))


def fold_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """A 60 x 14 channel output folded to the 368 targets (fed with level sequences)."""
    return to_level_sequence(spark, folder).select("row_no", reshape.fold_outputs(F.col("seq"), L).alias("out"))


def unpack_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Training targets in long form by variable and level."""
    rows = pack_measures(_t(spark, folder, "column_train"), L)
    return reshape.unpack_levels(rows, "y", L)


# ---- scoring ---------------------------------------------------------------------------------

def layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Schema problems of the wide exports against the layout; clean tables give no rows."""
    tables = {name: _t(spark, folder, name) for name in ("column_train", "column_score", "target_template")}
    return layout_check_of(spark, tables, L)


def scoring_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows with a null or NaN input, whose predictions will be missing."""
    return scoring_missing_report_of(_t(spark, folder, "column_score"), L)


def scoring_inputs(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Scoring inputs standardised with the training statistics, missing values kept."""
    from atmoframe.plans.predict import scoring_inputs as inputs_of
    return inputs_of(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), L)


def _long(df: DataFrame, arr: str, model: LinearModel, value: str) -> DataFrame:
    return reshape.long_targets(df, arr, model.targets, ["row_no"], value)


def batch_score(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """The linear model applied to every scoring row, in standardised space."""
    model = _model(spark, folder)
    return _long(scored(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L), "pred", model, "pred")


def destandardize(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Scoring predictions mapped back to physical units."""
    model = _model(spark, folder)
    phys = physical_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L)
    return _long(phys, "p", model, "p")


def tendency_override(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Predictions with the cloud-water override at levels 12..27."""
    model = _model(spark, folder)
    phys = physical_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L)
    return _long(phys.withColumn("v", override_values(F.col("p"), F.col("raw"), L)), "v", model, "value")


def depletion_clamp(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Predictions with the water depletion clamp."""
    model = _model(spark, folder)
    phys = physical_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L)
    return _long(phys.withColumn("v", clamp_values(F.col("p"), F.col("raw"), L)), "v", model, "value")


def correction_counts(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Per water target, how many scoring rows each correction changed and how many values are missing."""
    model = _model(spark, folder)
    rows = corrected_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L)
    flags = rows.select(F.posexplode(F.arrays_zip(correction_flags(F.col("p"), F.col("raw"), L).alias("f"),
                                                  F.col("value").alias("v"))).alias("pos", "e"))
    water = spark.createDataFrame([(t, model.targets[t]) for t, _ in L.water_pairs], "pos int, target string")
    found = (flags.where(F.col("pos").isin([t for t, _ in L.water_pairs]))
            .groupBy("pos")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("e.f.override").cast("long")).alias("n_override"),
                 F.sum(F.col("e.f.clamp").cast("long")).alias("n_clamp"),
                 F.sum(is_missing(F.col("e.v")).cast("long")).alias("n_nan")))
    return water.join(found, "pos", "left").na.fill(0).select("target", "n_rows", "n_override", "n_clamp", "n_nan")


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Template rows lined up with scoring rows by position and by sample id."""
    return align_predictions_of(_t(spark, folder, "column_score"), _t(spark, folder, "target_template"))


def _template_targets(spark: SparkSession, folder: str) -> list[str]:
    return [c for c in _t(spark, folder, "target_template").columns if c not in ("row_no", "sample_id")]


def predict_submission(spark: SparkSession, folder: str, out_dir: str | None = None,
                       n_holdout: int = DEFAULT_HOLDOUT, model_path: str | None = None) -> DataFrame:
    """Corrected predictions in template order, also written as a headered CSV."""
    model = _model(spark, folder, model_path)
    rows = corrected_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n_holdout), model, L)
    return _submit(spark, folder, rows, model.targets, out_dir)


def submission_write(spark: SparkSession, folder: str) -> DataFrame:
    """The submission CSV written and read back, one row per line and target."""
    out = new_folder(spark, "submission")
    predict_submission(spark, folder, out)
    return submission.read_csv(spark, submission.csv_path(out))


# ---- model -----------------------------------------------------------------------------------

def _scored_examples(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    ex = prepared(spark, folder, n_holdout).examples(spark)
    split = shards.split_label(F.col("shard"), "kaggle")
    return linear_scores(ex.withColumn("split", split).where(F.col("split") != "unused"), _model(spark, folder))


def mse_loss(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Mean squared error of the supplied model on training and validation examples."""
    return mse_by(_scored_examples(spark, folder, n_holdout), "split", L.n_targets)


def per_target_mse(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Validation error of the supplied model per target."""
    valid = _scored_examples(spark, folder, n_holdout).where(F.col("split") == "valid")
    return per_target_mse_of(valid, _model(spark, folder).targets)


def fit_regressor(spark: SparkSession, folder: str, lam: float | None = None, n_holdout: int = DEFAULT_HOLDOUT) -> DataFrame:
    """Ridge fit on the kaggle training shards, saved with the schema of the model table."""
    return fit_regressor_run(spark, prepared(spark, folder, n_holdout).examples(spark), new_folder(spark, "model"), L, lam)


def repeated_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Input states that occur more than once across training, validation, scoring and snapshot data."""
    n = tenth(spark, folder)
    train = with_position(_t(spark, folder, "column_train").select("row_no", pack(L.input_names).alias("x")), "row_no")
    split = F.when(shards.table_shard(F.col("ordinal"), n).isin(list(shards.VALIDATION_SHARDS)), F.lit("valid")).otherwise(F.lit("train"))
    cells = snapshots.pair_cells(snapshots.file_pairs(_files(spark, folder), L), L, with_y=False)
    return repeated_inputs_of(
        train.select(split.alias("split"), "row_no", "x")
        .unionByName(pack_inputs(_t(spark, folder, "column_score"), L).select(F.lit("score").alias("split"), "row_no", "x"))
        .unionByName(cells.select(F.lit("snapshot").alias("split"), F.lit(None).cast("long").alias("row_no"), "x")))


def stats_extend(spark: SparkSession, folder: str, out_dir: str | None = None, state_path: str | None = None) -> DataFrame:
    """The export's statistics extended by the archived snapshots, without reading the export again.

    ``state_path`` is the folder ``state`` that an earlier run left in its ``out_dir``; snapshots in it are not read again.
    """
    export = prepared(spark, folder, tenth(spark, folder)).moments(spark)
    weights = weights_of(_t(spark, folder, "target_template"), L)
    return extend_statistics(spark, export, _t(spark, folder, "snapshot_vars"), weights, out_dir or new_folder(spark, "extended"),
                             state_path).select("pos", "name", "n", "mean", "std", "scale")


# ---- whole runs ------------------------------------------------------------------------------

def tenth(spark: SparkSession, folder: str) -> int:
    """A tenth of the training export's rows, rounded up: the hold-out of the runs below."""
    return max(1, -(-_t(spark, folder, "column_train").count() // 10))


def _submit(spark: SparkSession, folder: str, rows: DataFrame, targets: list[str], out_dir: str | None) -> DataFrame:
    """Write corrected predictions as a headered CSV in template order, and return them in long form."""
    out = out_dir or new_folder(spark, "submission")
    wide = submission.materialise(spark, in_template_order(_t(spark, folder, "target_template"), rows), out)
    submission.write_csv(wide, targets, _template_targets(spark, folder), out)
    return reshape.long_targets(wide, "value", targets, ["row_no", "sample_id"], "value")


def fit_and_submit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """From the raw exports to a submission: statistics, examples, fitted linear model, corrected predictions.

    The model and its error on the validation shards are saved beside the submission.
    """
    n, out = tenth(spark, folder), out_dir or new_folder(spark, "fitted")
    examples = prepared(spark, folder, n).examples(spark)
    model = LinearModel.from_table(fit_regressor_run(spark, examples, out, L), L.n_inputs)
    valid = examples.where(shards.split_label(F.col("shard"), "kaggle") == "valid").withColumn("split", F.lit("valid"))
    mse_by(linear_scores(valid, model), "split", L.n_targets).write.mode("overwrite").parquet(join_path(out, "validation"))
    rows = corrected_predictions(_t(spark, folder, "column_score"), _stats(spark, folder, n), model, L)
    return _submit(spark, folder, rows, model.targets, out)


def snapshot_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, the linear model's error on archived snapshots before and after the water corrections."""
    stats, model = _stats(spark, folder, tenth(spark, folder)), _model(spark, folder)
    weights = weights_of(_t(spark, folder, "target_template"), L)
    cells = weigh_targets(snapshots.pair_cells(snapshots.file_pairs(_files(spark, folder), L), L), weights)
    rows = standardize_inputs(cells.select(F.col("x").alias("raw"), "x", F.col("y").alias("truth")), stats)
    scored_cells = corrected_scores(linear_scores(rows, model), stats, L)
    errors = scored_cells.select(F.posexplode(F.arrays_zip("p", "value", "truth")).alias("pos", "e")).select("pos", "e.*")
    known = errors.where("NOT (isnan(p) OR isnan(value) OR isnan(truth)) AND p IS NOT NULL AND value IS NOT NULL AND truth IS NOT NULL")
    found = known.groupBy("pos").agg(F.count("*").alias("rows"), F.avg(F.pow(F.col("p") - F.col("truth"), F.lit(2))).alias("mse_model"),
                                     F.avg(F.pow(F.col("value") - F.col("truth"), F.lit(2))).alias("mse_corrected"))
    names = spark.createDataFrame(list(enumerate(L.target_names)), "pos int, target string")
    return names.join(found, "pos", "left").select("pos", "target", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                                                   "mse_model", "mse_corrected")


# ---- snapshots -------------------------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.files(snapshots.latest_downloads(_t(spark, folder, "snapshot_vars")))


def snapshot_latest(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Each snapshot file by its latest download only, one row per variable.

    ``stored_path`` names the table that an earlier run of this job left; the folder's downloads are merged into it,
    path by path.
    """
    columns = ["path", "kind", "year", "month", "day", "second", "var_name", "units", "dims", "field_values", "fetched_at"]
    downloads = _t(spark, folder, "snapshot_vars").select(*columns)
    if stored_path:
        downloads = downloads.unionByName(spark.read.parquet(stored_path))
    return snapshots.latest_downloads(downloads).select(*columns)


def snapshot_scan(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decoded snapshot files, one row per file and grid cell.

    Files with a variable cut short are left out; their paths and the reason are written to ``quarantine`` in ``out_dir``.
    """
    files = _files(spark, folder)
    quarantine = join_path(out_dir or new_folder(spark, "scan"), "quarantine")
    snapshots.quarantined_files(files).write.mode("overwrite").parquet(quarantine)
    return snapshots.scan_cells(files, L)


def snapshot_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that cannot become examples, with the reason."""
    return snapshots.pair_problems(_files(spark, folder), L)


def snapshot_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Raw targets of paired snapshots: tendencies over the step and surface outputs."""
    pairs = snapshots.file_pairs(_files(spark, folder), L)
    return snapshots.pair_cells(pairs, L, with_x=False)


def flatten_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The 556 inputs of every cell of every complete input file."""
    return snapshots.input_file_cells(_files(spark, folder).where("complete"), L)


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly snapshot of the calendar with its input and output path and when each was last downloaded."""
    fetched = _t(spark, folder, "snapshot_vars").groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
    files = snapshots.snapshot_manifest(spark).join(fetched, "path", "left")
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    return files.groupBy("year", "month", "day", "second").agg(
        of("mli", "path").alias("input_path"), of("mlo", "path").alias("output_path"),
        of("mli", "fetched_at").alias("input_fetched_at"), of("mlo", "fetched_at").alias("output_fetched_at"))


def missing_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar files not yet downloaded complete."""
    return snapshots.missing_files(snapshots.snapshot_manifest(spark), _files(spark, folder), L)


# ---- training log ----------------------------------------------------------------------------

def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the epoch with the lowest validation loss, the earliest on a tie."""
    return training_log.best_model(_t(spark, folder, "epoch_log"))


def epoch_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One loss curve per run, reruns after a restart taken from their latest logging."""
    return training_log.epoch_loss_curve(_t(spark, folder, "epoch_log"))


def resume_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the epochs completed and the schedule progress to resume from."""
    return training_log.resume_state(_t(spark, folder, "epoch_log"))


# ---- record files and pieces --------------------------------------------------------------------


def parquet_chunks(spark: SparkSession, folder: str, n: int = DEFAULT_HOLDOUT, chunk_limit: int | None = None) -> DataFrame:
    """Examples stored as pieces by column group and chunk, read back."""
    out = new_folder(spark, "pieces")
    chunks.write_pieces(prepared(spark, folder, n).examples(spark), out, L, chunk_limit)
    return chunks.read_pieces(spark, out)
