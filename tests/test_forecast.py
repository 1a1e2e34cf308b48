"""The forest model: split properties, fit quality, scoring ranges and the shifted window."""

import random

from pyspark.sql import functions as F

from parcelscope.operators import forecast as M


def synthetic_rows(spark, n=1500, seed=5):
    """Made-up property values for the test: each year grows by a steady factor."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        base = rnd.uniform(2e5, 3e6)
        growth = rnd.uniform(1.0, 1.1)
        values = [int(base * growth ** k) for k in range(5)]
        rows.append((f"p{i}", *values[:4], rnd.randint(1900, 2020), rnd.choice(["V5K", "V6B", ""]),
                     values[4]))
    return spark.createDataFrame(
        rows, "pid string, lag_4 bigint, lag_3 bigint, lag_2 bigint, lag_1 bigint, "
              "year_built int, fsa string, label bigint")


def test_split_is_by_pid_and_independent_of_partitioning(spark):
    rows = synthetic_rows(spark, 400)
    a = {r["pid"]: r["is_train"] for r in M.split(rows).collect()}
    b = {r["pid"]: r["is_train"] for r in M.split(rows.repartition(5)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.65 < share < 0.85


def test_forest_beats_the_mean_and_stays_in_label_range(spark):
    rows = M.split(synthetic_rows(spark)).cache()
    model = M.fit_forest(rows, max_depth=6, num_trees=20)
    valid = M.predict(model, rows.where(~F.col("is_train")), keep=["label"])
    assert valid.count() > 200
    assert M.r2_score(valid).first()["r2"] > 0.8
    lo, hi = rows.where("is_train").agg(F.min("label"), F.max("label")).first()
    scored = M.predict(model, rows, keep=["pid"]).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= scored[0] and scored[1] <= hi
    shifted = M.predict(model, M.shift_window(rows), keep=["pid", "actual"])
    assert shifted.count() == rows.count()


def test_shift_window_moves_each_year_forward(spark):
    rows = spark.createDataFrame([("p", 1, 2, 3, 4, 1990, "V5K", 5)],
                                 "pid string, lag_4 bigint, lag_3 bigint, lag_2 bigint, "
                                 "lag_1 bigint, year_built int, fsa string, label bigint")
    r = M.shift_window(rows).collect()[0]
    assert (r["lag_4"], r["lag_3"], r["lag_2"], r["lag_1"], r["actual"]) == (2, 3, 4, 5, 5)
