"""Skew-safe numbering and running sums equal plain windows, with one key holding a third of the rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dunning.functions.windows import positions_ranged, positions_split, running_sum_split


def _skewed(spark, n=3000):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        g = 0 if i % 3 == 0 else rng.randint(1, 50)  # key 0 holds a third of all rows
        rows.append((g, rng.randint(0, 40), rng.choice([None, 1.5, 2.0, 7.0]), i))
    return spark.createDataFrame(rows, "g int, t int, v double, id int")


def test_positions_split_equals_row_number(spark):
    df = _skewed(spark)
    order = [F.col("t"), F.col("id")]
    got = positions_split(df, ["g"], order, F.floor(F.col("t") / 10), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("id", "n").exceptAll(want.select("id", "n")).count() == 0
    assert got.count() == df.count()


def test_running_sum_split_equals_window_sum(spark):
    df = _skewed(spark)
    order = [F.col("t"), F.col("id")]
    got = running_sum_split(df, ["g"], order, F.col("t"), F.coalesce("v", F.lit(0.0)), "s")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum(F.coalesce("v", F.lit(0.0))).over(w))
    a = {r.id: r.s for r in got.select("id", "s").collect()}
    b = {r.id: r.s for r in want.select("id", "s").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_positions_ranged_equals_row_number(spark):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("t").desc(), F.col("id")]
    got = positions_ranged(df, ["g"], order, "n", num_partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("id", "n").exceptAll(want.select("id", "n")).count() == 0
    assert got.count() == df.count()
