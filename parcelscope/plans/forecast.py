"""Model jobs: features, split, the fitted forest and everything scored with it.

The forest is fitted once per input delivery and saved with its area
vocabulary under the shared output folder; later jobs load it instead of
refitting.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import forecast as M
from parcelscope.operators import stats as S
from parcelscope.operators.panel import yearly_value_change
from parcelscope.operators.quantiles import value_at_rank
from parcelscope.plans.storage import (
    delivery_path,
    is_complete,
    mark_complete,
    materialize,
    output_path,
    write_table,
)
from parcelscope.plans.valuation import panel
from parcelscope.sources.tables import Inputs

MODEL_NAME = "forest_model"


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete panel cases: 2019-2022 values, construction year, area and 2023 label."""
    return M.model_features(panel(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their training flag."""
    return M.split(model_features(spark, data_dir))


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable three-to-one split of the model rows by property."""
    return model_rows(spark, data_dir).select("pid", "is_train")


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None when no save there was completed."""
    return PipelineModel.load(path) if is_complete(spark, path) else None


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)
    mark_complete(spark, path)


def forest_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The saved forest for this delivery, fitted and saved on first use."""
    path = delivery_path(spark, data_dir, MODEL_NAME)
    model = load_model(spark, path)
    if model is None:
        rows = rows if rows is not None else materialize(model_rows(spark, data_dir))
        model = M.fit_forest(rows)
        save_model(spark, model, path)
    return model


def forest_validation_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation row counts and the forest's R-squared on validation rows."""
    rows = materialize(model_rows(spark, data_dir))
    model = forest_model(spark, data_dir, rows)
    valid = M.predict(model, rows.where(~F.col("is_train")), keep=["label"])
    counts = rows.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
        F.count(F.when(~F.col("is_train"), 1)).alias("n_valid"))
    return S.combine_rows([counts, M.r2_score(valid)], []).select("n_train", "n_valid", "r2")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row with its 2023 prediction (training rows included), unwritten."""
    rows = materialize(model_rows(spark, data_dir))
    model = forest_model(spark, data_dir, rows)
    return M.predict(model, rows, keep=["pid", "is_train", "fsa", "label"])


def forest_predict_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted 2023 value beside the actual one for every complete case; stored."""
    out = scored_rows(spark, data_dir).select(
        "pid", "is_train", F.col("label").alias("actual"), "prediction")
    return write_table(out, output_path(spark, data_dir, "forest_predict_2023"))


def forest_forecast_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 forecast from the 2020-2023 values with the same model, no refit; stored."""
    rows = materialize(model_features(spark, data_dir))
    model = forest_model(spark, data_dir)
    shifted = M.shift_window(rows)
    out = M.predict(model, shifted, keep=["pid", "actual"]).select(
        "pid", F.col("actual").alias("actual_2023"), F.col("prediction").alias("prediction_2024"))
    return write_table(out, output_path(spark, data_dir, "forest_forecast_2024"))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted 2023 values of the validation rows."""
    scored = scored_rows(spark, data_dir).where(~F.col("is_train"))
    return scored.select("pid", F.col("label").alias("truth"), "prediction")


def summarize_predictions(scored: DataFrame) -> DataFrame:
    """Count, mean, exact median, population std and range of actual and predicted values."""
    long = scored.select(F.inline(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("actual").cast("double").alias("value")),
        F.struct(F.lit("predicted").alias("series"), F.col("prediction").alias("value")))))
    return S.summarize(long, "value", ["series"])


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of actual against predicted 2023 values over all scored rows."""
    scored = scored_rows(spark, data_dir).select(F.col("label").alias("actual"), "prediction")
    return summarize_predictions(scored)


def prediction_error_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, mean absolute error and bias of the validation predictions."""
    valid = scored_rows(spark, data_dir).where(~F.col("is_train"))
    miss = F.col("prediction") - F.col("label")
    return valid.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(miss)).alias("mae"),
        F.avg(miss).alias("bias"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each model input in the fitted forest (summing to 1)."""
    model = forest_model(spark, data_dir)
    return spark.createDataFrame(M.feature_importances(model), "feature string, importance double")


def forecast_ranges_2024(spark: SparkSession, data_dir: str, coverage: float = 0.9) -> DataFrame:
    """Every 2024 forecast with a range that held for ``coverage`` of the properties not trained on.

    The range is as wide, in proportion, as the model's errors on the validation
    rows; ``outcome`` is the 2024 report's total and ``inside`` whether it fell
    into the range. With too few validation rows there is no range.
    """
    errors = materialize(holdout_predictions(spark, data_dir).where("truth > 0 and prediction > 0").select(
        F.abs(F.log(F.col("prediction") / F.col("truth"))).alias("error")))
    n = errors.count()
    rank = math.ceil(Fraction(str(coverage)) * (n + 1))
    width = value_at_rank(errors, "error", rank, n) if rank <= n else None
    outcome = yearly_value_change(Inputs(spark, data_dir).tax_report()).where("report_year = 2024").select(
        "pid", F.col("total").alias("outcome"))
    times = F.lit(None if width is None else math.exp(width)).cast("double")
    ranged = forest_forecast_2024(spark, data_dir).select(
        "pid", "prediction_2024", (F.col("prediction_2024") / times).alias("low"),
        (F.col("prediction_2024") * times).alias("high"))
    return ranged.join(outcome, "pid", "left").withColumn(
        "inside", F.col("outcome").between(F.col("low"), F.col("high")))
