"""Window-style computations that stay balanced when one key is hot.

A plain ``Window.partitionBy(k)`` sends every row of a key to one task. The
call logs have a dialler test line with a tenth of all bot calls, and a
campaign-less bucket that holds most calls of a month, so the helpers here
split such groups:

* ``positions_split`` / ``running_sum_split``: exact row numbers and running
  sums computed per (group, split), where ``split`` is a coarse column that
  never decreases along the ordering (a minute of the call time, a day). A
  small per-(group, split) table supplies the offset of earlier splits.
* ``positions_ranged``: exact row numbers for groups too big for any coarse
  split: the rows are range-partitioned on (group, ordering), numbered by
  their place in the sorted partition, and offset by the sizes of the earlier
  partitions holding the same group.
* ``range_sums``: what events add up to in a range of days of their key, from
  two looks at the running totals instead of pairs of ranges and events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.joins import null_safe_join
from dunning.functions.lineage import cut_lineage

Cols = Sequence[str]


def positions_split(
    df: DataFrame, part: Cols, order: Sequence[Column], split: Column, name: str
) -> DataFrame:
    """``row_number()`` over ``partitionBy(part).orderBy(order)``, computed per split.

    ``split`` must not decrease along ``order`` within a group; then the rank
    inside (group, split) plus the row count of the group's earlier splits is
    the rank inside the group.
    """
    d = df.withColumn("_split", split)
    local = Window.partitionBy(*part, "_split").orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(local))
    counts = d.groupBy(*part, "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = null_safe_join(d, offsets, [*part, "_split"])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_split", "_local", "_offset"
    )


def running_sum_split(
    df: DataFrame, part: Cols, order: Sequence[Column], split: Column, value: Column, name: str
) -> DataFrame:
    """Running ``sum(value)`` over ``partitionBy(part).orderBy(order)`` rows up to the current one.

    As ``positions_split``: a running sum inside (group, split) plus the totals
    of the group's earlier splits.
    """
    d = df.withColumn("_split", split).withColumn("_v", value)
    local = Window.partitionBy(*part, "_split").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum("_v").over(local))
    totals = d.groupBy(*part, "_split").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*part).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_split", F.sum("_t").over(before).alias("_offset"))
    out = null_safe_join(d, offsets, [*part, "_split"])
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    return out.withColumn(name, total).drop("_split", "_v", "_local", "_offset")


def positions_ranged(
    df: DataFrame, part: Cols, order: Sequence[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """``row_number()`` over ``partitionBy(part).orderBy(order)`` for arbitrarily large groups.

    ``order`` must make rows unique within a group. Rows are range-partitioned
    on (part, order) so a hot group spreads over many tasks; the sorted
    partitions are stamped with ``monotonically_increasing_id`` (partition
    index in the high bits, position in the low bits) and saved with a
    reliable checkpoint, so the offsets and the numbered rows come from the
    same partitioning even if a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in part] + list(order)
    # The input is saved first, so the range sampling and the shuffle both read it
    # instead of computing the upstream plan twice.
    df = cut_lineage(df)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged).withColumn("_pid", F.shiftright("_rid", 33))
    firsts = tagged.groupBy("_pid", *part).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(
        "_pid", *part, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per (partition, group present in it): bounded by partitions + groups.
    out = null_safe_join(tagged, firsts, ["_pid", *part])
    rank = F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1)
    return out.withColumn(name, rank.cast("bigint")).drop("_rid", "_pid", "_first", "_offset")


def range_sums(events: DataFrame, ranges: DataFrame, key: Cols, day: str, start: str, end: str, values: Cols) -> DataFrame:
    """``ranges`` with the sums of ``values`` over the events of the same key dated from ``start`` to ``end``, and ``last_day``.

    The rows of ``ranges`` must differ. Events of a day are added up first, so a
    key has no more rows than days and ranges, however many events it has. A
    range without events, or one that ends before it starts, has sums of 0 and
    ``last_day`` NULL. ``values`` are integers or decimals.
    """
    daily = events.where(F.col(day).isNotNull()).groupBy(*key, F.col(day).alias("_day")).agg(*[F.sum(v).alias(v) for v in values])
    daily = daily.withColumns({"_event": F.col("_day"), "_sign": F.lit(0), "_range": F.lit(None).cast(ranges.schema)})
    ends = F.explode(F.array(
        F.struct(F.date_sub(start, 1).alias("_day"), F.lit(-1).alias("_sign")), F.struct(F.col(end).alias("_day"), F.lit(1).alias("_sign"))
    ))
    looks = ranges.select(*key, F.struct(*ranges.columns).alias("_range"), ends.alias("e")).select(*key, "e.*", "_range")
    both = daily.unionByName(looks, allowMissingColumns=True)
    # A look stands after the events of its day.
    so_far = Window.partitionBy(*key).orderBy("_day", F.col("_sign") != 0).rowsBetween(Window.unboundedPreceding, 0)
    both = both.select(*key, "_sign", "_range", F.max("_event").over(so_far).alias("_event"), *[F.sum(v).over(so_far).alias(v) for v in values])
    valid = F.col(f"_range.{end}") >= F.col(f"_range.{start}")
    found = both.where(F.col("_sign") != 0).groupBy(*key, "_range").agg(
        F.max(F.when(valid & (F.col("_sign") == 1) & (F.col("_event") >= F.col(f"_range.{start}")), F.col("_event"))).alias("last_day"),
        *[F.coalesce(F.sum(F.when(valid, F.when(F.col("_sign") == 1, F.col(v)).otherwise(-F.col(v)))), F.lit(0)).alias(v) for v in values],
    )
    return found.select("_range.*", *values, "last_day")
