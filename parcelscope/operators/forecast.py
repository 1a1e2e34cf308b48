"""Random-forest valuation model: features, repeatable split, fit, scoring, forecast.

The model learns next year's value from the four previous yearly values, the
construction year and the postal area (one 0/1 indicator per area of the
training vocabulary, none dropped).  Inputs are named lags, so sliding the
window one year forward is a re-aliasing of columns, not a change of model.
Fitting and scoring are MLlib's distributed tree learner and transformer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import seeded_hash

LAGS = ("lag_4", "lag_3", "lag_2", "lag_1")
FEATURE_COLUMNS = (*LAGS, "year_built", "fsa")

# Forest settings: 100 trees with seed 50 as in the study; depth and split
# search (bins per continuous feature) are recorded in the saved model.  Node
# statistics of many nodes are gathered per pass over the data (aggregation
# memory) and each row's node is cached, which keeps the passes few.
NUM_TREES = 100
SEED = 50
MAX_DEPTH = 8
MAX_BINS = 32
AGGREGATION_MB = 1024
ROWS_PER_PARTITION = 50_000
SPLIT_SEED = 50
TRAIN_SHARE = 0.75


def model_features(panel: DataFrame, target_year: int = 2023) -> DataFrame:
    """Complete panel cases as model rows: four lagged values, year built, area, label.

    ``lag_k`` is the value ``k`` years before ``target_year``; rows missing any
    input or the label are dropped, repeats stay.
    """
    lags = {f"lag_{k}": F.col(f"price_{target_year - k}") for k in range(4, 0, -1)}
    label = F.col(f"price_{target_year}")
    rows = panel.select("pid", *[c.alias(n) for n, c in lags.items()], "year_built", "fsa",
                        label.alias("label"))
    return rows.na.drop(how="any", subset=[*LAGS, "year_built", "fsa", "label"])


def train_flag(pid: str = "pid", seed: int = SPLIT_SEED, share: float = TRAIN_SHARE):
    """True for training rows: the seeded 32-bit hash of the pid below ``share * 2^32``.

    Depends only on the pid, so all rows of a property fall on one side and
    the split does not change with row order or partitioning.
    """
    return seeded_hash(seed, F.col(pid)) < F.lit(int(share * 2 ** 32))


def split(features: DataFrame) -> DataFrame:
    """``features`` with an ``is_train`` column."""
    return features.withColumn("is_train", train_flag())


def area_index(rows: DataFrame) -> list:
    """Stages that number the areas of ``rows``, one by one in alphabetical order."""
    # Areas are indexed under a prefixed name: an empty area ('') is a valid
    # area but cannot name a vector attribute.
    area_key = SQLTransformer(statement="SELECT *, concat('fsa:', fsa) AS fsa_key FROM __THIS__")
    indexer = StringIndexer(inputCol="fsa_key", outputCol="fsa_index",
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    return [area_key, indexer.fit(area_key.transform(rows))]


def forest_pipeline(areas: list, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS,
                    num_trees: int = NUM_TREES, seed: int = SEED) -> Pipeline:
    """One-hot encoding of the numbered ``areas``, feature assembly and the regression forest."""
    encoder = OneHotEncoder(inputCols=["fsa_index"], outputCols=["fsa_onehot"],
                            dropLast=False)
    assembler = VectorAssembler(inputCols=[*LAGS, "year_built", "fsa_onehot"],
                                outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label",
                                   predictionCol="prediction", numTrees=num_trees, seed=seed,
                                   maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all",
                                   maxMemoryInMB=AGGREGATION_MB, cacheNodeIds=True)
    return Pipeline(stages=[*areas, encoder, assembler, forest])


def fit_forest(rows: DataFrame, **settings) -> PipelineModel:
    """Fit the pipeline on the training rows of ``rows`` (output of :func:`split`).

    Every area of ``rows`` gets an indicator, whether or not it has training
    rows. Trees draw their samples partition by partition, so the training rows
    are dealt by their content into a number of partitions that follows from
    their count: the same rows give the same model on any cluster.
    """
    train = rows.where(F.col("is_train")).select(*FEATURE_COLUMNS, F.col("label").cast("double"))
    parts = max(8, -(-train.count() // ROWS_PER_PARTITION))
    train = train.repartition(parts, *train.columns).sortWithinPartitions(*train.columns)
    return forest_pipeline(area_index(rows), **settings).fit(train)


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score ``rows`` (which need the feature columns); returns ``keep`` + ``prediction``."""
    scored = model.transform(rows)
    return scored.select(*keep, "prediction")


def shift_window(features: DataFrame) -> DataFrame:
    """Slide the inputs one year forward: the label becomes ``lag_1``, and so on."""
    return features.select(
        "pid",
        F.col("lag_3").alias("lag_4"),
        F.col("lag_2").alias("lag_3"),
        F.col("lag_1").alias("lag_2"),
        F.col("label").alias("lag_1"),
        "year_built", "fsa",
        F.col("label").alias("actual"),
    )


def r2_score(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``1 - SSE / SST`` over ``scored`` (NULL when the label has no spread)."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    agg = scored.agg(
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.count(y).alias("_n"),
    )
    sst = F.col("_var") * F.col("_n")
    return agg.select(F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """``(input name, importance)`` per model input: the lags, year built and each area."""
    indexer = model.stages[1]
    areas = [label.split(":", 1)[1] for label in indexer.labels]
    weights = model.stages[-1].featureImportances.toArray()
    names = [*LAGS, "year_built", *[f"fsa={a}" for a in areas]]
    # The last indicator is for areas that the model rows didn't have.
    names += ["fsa=<unseen>"] * (len(weights) - len(names))
    return [(names[i], float(w)) for i, w in enumerate(weights)]
