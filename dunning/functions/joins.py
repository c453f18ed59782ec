"""Join helpers: NULL-safe equi-joins and one-row frames side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def spread(df: DataFrame) -> DataFrame:
    """``df`` for a join that must stay on the executors.

    One row per text or fingerprint of a corpus can be just small enough for
    Spark to broadcast; several such tables at once fill the driver's memory.
    """
    return df.hint("merge")


# Most keys that ``narrowed`` sends to every executor; they take about 50 MB there.
FEW_KEYS = 500_000


def narrowed(df: DataFrame, column: Column, keys: DataFrame) -> DataFrame:
    """``df`` without rows whose ``column`` is not among the values of ``keys`` (one column), if these are few.

    It saves a later join or aggregate from shuffling rows that meet no key.
    Where there are many keys, ``df`` comes back whole. ``keys`` is read twice, so
    it should be saved.
    """
    known = keys.toDF("_known").distinct()
    if known.limit(FEW_KEYS + 1).count() > FEW_KEYS:
        return df
    return df.join(F.broadcast(known), column == F.col("_known"), "left_semi")


def single_rows(*frames: DataFrame) -> DataFrame:
    """Put one-row frames with distinct columns side by side as one row.

    The frames are stacked and each column keeps its only non-NULL value, so
    no join (and no cartesian product) is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
