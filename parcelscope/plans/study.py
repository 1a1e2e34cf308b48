"""The whole valuation study as one resumable run.

Stages run in dependency order.  Each stage reads only the input tables and
the stored outputs of earlier stages, writes its outputs as tables (replacing
any partial attempt; independent outputs of one stage as concurrent Spark
jobs), and only then records itself as done in the run's manifest with its
outputs' row counts.  A rerun after a stop anywhere skips the
recorded stages and starts at the first unfinished one, so no output is ever
partial or doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from parcelscope.operators import forecast as M
from parcelscope.operators import geo as G
from parcelscope.operators import index
from parcelscope.operators import panel as P
from parcelscope.operators import reports as R
from parcelscope.operators import stats as S
from parcelscope.plans.forecast import load_model, save_model, summarize_predictions
from parcelscope.plans.storage import delivery_path
from parcelscope.sources.tables import TABLE_NAMES, Inputs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class StudyRun:
    """Folder layout and table access of one run over one delivery."""

    spark: SparkSession
    inputs: Inputs
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> int:
        """Write output ``name`` (replacing a partial attempt) and return its row count,
        which Parquet keeps in the written files' footers."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.table(name).count()

    def write_all(self, outputs: dict[str, Callable[[], DataFrame]]) -> dict[str, int]:
        """Write independent outputs of one stage as concurrent Spark jobs."""
        if len(outputs) == 1:
            (name, build), = outputs.items()
            return {name: self.write(name, build())}
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            futures = {name: pool.submit(lambda n=name, b=build: self.write(n, b()))
                       for name, build in outputs.items()}
            return {name: future.result() for name, future in futures.items()}

    def done(self) -> dict[str, int]:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.path("manifest")).collect()
        except AnalysisException:
            return {}
        return {r["output"]: r["row_count"] for r in rows}

    def mark_done(self, outputs: dict[str, int]) -> None:
        rows = self.spark.createDataFrame(list(outputs.items()), MANIFEST_SCHEMA)
        rows.write.mode("append").parquet(self.path("manifest"))

    def model(self) -> PipelineModel:
        return PipelineModel.load(self.path("forest_model"))


def _rates(run: StudyRun) -> dict[str, int]:
    rates = index.inflation_rates(run.inputs.cpi(), (2020, 2021, 2022, 2023), 2019)
    return {"cpi_inflation_rates": run.write("cpi_inflation_rates", rates)}


def _panel(run: StudyRun) -> dict[str, int]:
    full = P.valuation_panel(run.inputs.tax_report(), run.table("cpi_inflation_rates"),
                             drop_null_fsa=False)
    run.write("panel_all_areas", full)
    stored = run.table("panel_all_areas")
    return {"valuation_panel": run.write("valuation_panel", stored.where(F.col("fsa").isNotNull()))}


def _panel_tables(run: StudyRun) -> dict[str, int]:
    full, panel = run.table("panel_all_areas"), run.table("valuation_panel")
    return run.write_all({
        "carried_price_long": lambda: P.carried_long(full),
        "carried_price_2023": lambda: full.select("pid", "carried_2023"),
        "pid_address_export": lambda: P.address_export(panel),
    })


def _reports(run: StudyRun) -> dict[str, int]:
    panel = run.table("valuation_panel")
    return run.write_all({
        "avg_price_by_year_built": lambda: R.avg_price_by_year_built(panel),
        "area_price_report": lambda: R.area_price_report(panel),
    })


def _fit(run: StudyRun) -> dict[str, int]:
    run.write("model_rows", M.split(M.model_features(run.table("valuation_panel"))))
    rows = run.table("model_rows")
    model = load_model(run.spark, run.path("forest_model"))
    if model is None:
        model = M.fit_forest(rows)
        save_model(run.spark, model, run.path("forest_model"))
    valid = M.predict(model, rows.where(~F.col("is_train")), keep=["label"])
    counts = rows.agg(F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
                      F.count(F.when(~F.col("is_train"), 1)).alias("n_valid"))
    r2 = S.combine_rows([counts, M.r2_score(valid)], []).select("n_train", "n_valid", "r2")
    return {"forest_validation_r2": run.write("forest_validation_r2", r2)}


def _score(run: StudyRun) -> dict[str, int]:
    rows, model = run.table("model_rows"), run.model()
    scored = M.predict(model, rows, keep=["pid", "is_train", "label"])
    predict = scored.select("pid", "is_train", F.col("label").alias("actual"), "prediction")
    forecast = M.predict(model, M.shift_window(rows), keep=["pid", "actual"]).select(
        "pid", F.col("actual").alias("actual_2023"), F.col("prediction").alias("prediction_2024"))
    out = run.write_all({"forest_predict_2023": lambda: predict,
                         "forest_forecast_2024": lambda: forecast})
    holdout = run.table("forest_predict_2023").where(~F.col("is_train")).select(
        "pid", F.col("actual").alias("truth"), "prediction")
    out["holdout_predictions"] = run.write("holdout_predictions", holdout)
    return out


def _locate(run: StudyRun) -> dict[str, int]:
    addresses = run.table("pid_address_export")
    register = G.register_sites(run.inputs.address_points())
    located = G.locate(addresses, register, run.inputs.geocodes())
    return {"locate_properties": run.write("locate_properties", located)}


def _analyses(run: StudyRun) -> dict[str, int]:
    def correlation() -> DataFrame:
        near = G.nearest_station(run.table("locate_properties"), run.inputs.transit_stations())
        carried = run.table("carried_price_2023").where(F.col("pid").isNotNull())
        pairs = near.where(F.col("pid").isNotNull()).join(carried, "pid", "inner")
        return S.correlation(pairs, "distance", "carried_2023")

    return run.write_all({
        "carried_price_trend": lambda: S.linear_fit(run.table("carried_price_long"), "year",
                                                    "carried_price"),
        "station_distance_correlation": correlation,
    })


def _summary(run: StudyRun) -> dict[str, int]:
    summary = summarize_predictions(run.table("forest_predict_2023"))
    return {"prediction_summary": run.write("prediction_summary", summary)}


STAGES: list[tuple[str, Callable[[StudyRun], dict[str, int]]]] = [
    ("cpi_inflation_rates", _rates),
    ("valuation_panel", _panel),
    ("panel_tables", _panel_tables),
    ("reports", _reports),
    ("forest_validation_r2", _fit),
    ("scoring", _score),
    ("locate_properties", _locate),
    ("analyses", _analyses),
    ("prediction_summary", _summary),
]

STAGE_OUTPUTS = {
    "cpi_inflation_rates": ["cpi_inflation_rates"],
    "valuation_panel": ["valuation_panel"],
    "panel_tables": ["carried_price_long", "carried_price_2023", "pid_address_export"],
    "reports": ["avg_price_by_year_built", "area_price_report"],
    "forest_validation_r2": ["forest_validation_r2"],
    "scoring": ["forest_predict_2023", "forest_forecast_2024", "holdout_predictions"],
    "locate_properties": ["locate_properties"],
    "analyses": ["carried_price_trend", "station_distance_correlation"],
    "prediction_summary": ["prediction_summary"],
}


def run_study(spark: SparkSession, inputs: Inputs, root: str, until: str | None = None) -> DataFrame:
    """Run (or resume) the study over ``inputs`` with outputs under ``root``.

    ``until`` stops after the named stage, leaving later stages for a rerun.
    Returns the manifest: one row per written output with its row count.
    """
    inputs.require(*TABLE_NAMES)
    run = StudyRun(spark, inputs, root.rstrip("/"))
    finished = run.done()
    for name, stage in STAGES:
        if not all(o in finished for o in STAGE_OUTPUTS[name]):
            counts = stage(run)
            run.mark_done(counts)
            finished.update(counts)
        if name == until:
            break
    return spark.read.schema(MANIFEST_SCHEMA).parquet(run.path("manifest")).groupBy("output").agg(
        F.max("row_count").alias("row_count"))


def valuation_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the raw tables to all outputs, resuming a stopped run."""
    return run_study(spark, Inputs(spark, data_dir), delivery_path(spark, data_dir, "study"))
