"""Assigns rows to shards by jump consistent hashing, so that adding a shard moves no more rows than it must."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key. With one more shard, a key stays or moves to the new one."""
    keys = keys.astype(np.uint64)
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    active = np.ones(len(keys), bool)
    while active.any():
        shard[active] = jump[active]
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((shard + 1) * (2.0**31 / ((keys >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        active &= jump < shards
    return shard


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0), ``slot`` (from 0 without gaps in each shard) and ``grown_shard``.

    ``shard`` depends on the value of the column ``key`` and the number of
    shards alone; rows with a NULL key share a shard. ``grown_shard`` is
    where the row is with one shard more. Rows are numbered where they are,
    and each part of the table adds the size of the parts before it, so no
    shard has to fit into one task. Columns of these names are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    source = rows.select(
        F.struct(*[rows[c] for c in names]).alias("_row"), F.xxhash64(rows[key]).alias("_key"), F.spark_partition_id().alias("_part")
    )
    added = [("shard", pa.int32()), ("grown_shard", pa.int32()), ("_place", pa.int64())]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        for b in batches:
            keys = b.column(1).to_numpy().view(np.uint64)
            shard = jump_hash(keys, shards)
            place = np.zeros(len(keys), np.int64)
            for s in range(shards):
                own = np.flatnonzero(shard == s)
                place[own] = seen[s] + np.arange(len(own))
                seen[s] += len(own)
            new = [pa.array(x, t) for x, (_, t) in zip((shard, jump_hash(keys, shards + 1), place), added)]
            yield pa.record_batch([b.column(0), b.column(2), *new], ["_row", "_part", *[n for n, _ in added]])

    schema = T.StructType([source.schema["_row"], source.schema["_part"]]).add("shard", "integer").add("grown_shard", "integer").add("_place", "long")
    # Saved, so that the counts and the rows come from the same parts.
    placed = cut_lineage(source.mapInArrow(numbered, schema))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_part").agg(F.count("*").alias("n")).select(
        "shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")
    )
    # A row per shard and part of the table, however many rows there are.
    return placed.join(F.broadcast(starts), ["shard", "_part"]).select(
        "_row.*", "shard", (F.col("_start") + F.col("_place")).alias("slot"), "grown_shard"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, ``shard=0`` and so on."""
    sharded.write.partitionBy("shard").parquet(path)
