"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within distance k meet in the middle: some 64-bit value lies
within half of k of both. Every fingerprint therefore emits all values within
half the distance, and those that share a value are linked. A value's group
holds no more fingerprints than there are values around it, whatever the data,
because equal fingerprints are merged first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.functions.joins import spread
from dunning.functions.lineage import cut_lineage
from dunning.llm.components import connected_components
from dunning.llm.rows import KEY, keyed, own_id, packed

_CHUNK = 1 << 16


def simhash(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, as a signed number.

    Words are what white space separates, A-Z in lower case; every shingle
    counts as often as it occurs. A text of fewer words is one shingle; one
    without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    grams = zip(*(parts[i:] for i in range(words))) if len(parts) > words else iter([parts])
    ones, n = np.zeros(64, np.int64), 0
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in islice(grams, _CHUNK)), np.uint64)
        if not len(hashes):
            break
        n += len(hashes)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    value = sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row key and ``_fp``, the SimHash of each row's whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([simhash(x, words) for x in b.column(2).to_pylist()], pa.int64())
            yield pa.record_batch([b.column(0), b.column(1), prints], [*KEY, "_fp"])

    return keyed(docs, doc_id, text).mapInArrow(hashed, "_id bigint, _text_key bigint, _fp bigint")


def _flips(bits: int, width: int = 64) -> Column:
    """All masks with up to ``bits`` of the lowest ``width`` bits set, as an array of bigint."""
    masks = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(width), n)]
    signed = ",".join(str(m - (1 << 64) if m >> 63 else m) for m in masks)
    return F.split(F.lit(signed), ",").cast("array<bigint>")


def _odd(c: Column) -> Column:
    return F.bit_count(c) % 2 == 1


def _around(value: Column, max_bits: int, width: int = 64) -> Column:
    """The masks that lead from ``value`` halfway to all others within ``max_bits``.

    An odd distance has no middle. Two values an odd distance apart differ in
    the parity of their bits, so those of even parity go the longer half.
    """
    low = max_bits // 2
    if max_bits % 2 == 0:
        return _flips(low, width)
    return F.when(_odd(value), _flips(low, width)).otherwise(_flips(low + 1, width))


def _with_company(fps: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """The fingerprints that can have another one within ``max_bits``.

    Of two such fingerprints, one 32-bit half differs in at most half the
    bits, so the halves meet in the middle too; the other half, cut into more
    than ``max_bits`` blocks, has a block that is equal in both. With
    ``blocks`` 1 only the first is asked for. Only counts per value are
    compared, no pairs are made.
    """
    half = lambda i: F.shiftrightunsigned(F.col("_fp"), 32 * i).bitwiseAND(0xFFFFFFFF)
    width = -(-32 // blocks)
    sides = F.explode(F.array(*[
        F.struct(F.lit(blocks * i + b).alias("side"), half(i).alias("half"),
                 (F.shiftrightunsigned(half(1 - i), width * b).bitwiseAND((1 << width) - 1) if blocks > 1 else F.lit(0)).cast("bigint").alias("block"))
        for i in (0, 1) for b in range(blocks)
    ]))
    # Dealt out first, because few fingerprints become many values.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = fps.repartition(tasks, "_fp").select("_fp", sides.alias("h")).select("_fp", "h.*")
    near = halves.select("*", F.explode(_around(F.col("half"), max_bits // 2, 32)).alias("mask"))
    near = near.select("_fp", "side", "block", F.col("half").bitwiseXOR(F.col("mask")).alias("half"))
    keys = ["side", "block", "half"]
    shared = cut_lineage(near.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys))
    return cut_lineage(_at_values(near, shared, keys))


def _at_values(near: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprints of ``near`` that have one of the ``values``.

    Spark judges the size of ``near`` by the few fingerprints that its values
    are made from, and would send them all through the driver to broadcast
    them; the hint keeps them on the executors.
    """
    return spread(near).join(values, keys).select("_fp").distinct()


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``_fp`` within ``max_bits`` of each other.

    In a shared value's group, the fingerprint nearest to the value is linked
    to all others when it lies within the shorter half of the distance; any
    other pair in reach also meets at a value nearer to one of the two. Most
    fingerprints have no other in reach; two rounds of counting set them
    aside before the many values around the rest are made.
    """
    near = _with_company(_with_company(fps, max_bits, 1), max_bits, max_bits + 1)
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = near.repartition(tasks, "_fp").select("_fp", F.explode(_around(F.col("_fp"), max_bits)).alias("mask"))
    member = F.struct(F.bit_count("mask").alias("bits"), F.col("_fp").alias("fp"))
    groups = (
        around.groupBy(F.col("_fp").bitwiseXOR(F.col("mask")).alias("value"))
        .agg(F.sort_array(F.collect_list(member)).alias("near"))
        .where((F.size("near") > 1) & (F.col("near")[0]["bits"] <= max_bits // 2))
    )
    links = groups.select(F.col("near")[0]["fp"].alias("a"), F.explode("near.fp").alias("b"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The row key, ``_fp``, ``_root`` and ``_group`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``_root`` is the least fingerprint that links lead to, and ``_group`` the
    smallest id (NULL if none has one). Where ids repeat, rows that are not
    linked can share a ``_group``, but never a ``_root``.
    Texts without words have fingerprint 0 and link like any other.
    """
    prints = cut_lineage(fingerprints(docs, words, doc_id, text))
    distinct = cut_lineage(prints.groupBy("_fp").agg(F.min(own_id()).alias("_least")))
    roots = connected_components(near_links(distinct.select("_fp"), max_bits))
    rooted = distinct.join(spread(roots), distinct["_fp"] == roots["node"], "left").select(
        "_fp", "_least", F.coalesce("root", "_fp").alias("_root")
    )
    groups = rooted.groupBy("_root").agg(F.min("_least").alias("_group"))
    grouped = rooted.join(spread(groups), "_root").select("_fp", "_root", "_group")
    return prints.join(spread(grouped), "_fp").select(*KEY, "_fp", "_root", "_group")


def one_per_group(
    docs: DataFrame, words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id."""
    found = near_duplicates(docs, words, max_bits, doc_id, text)
    chosen = found.groupBy("_root").agg(F.min(F.struct(*KEY)).alias("k")).select("k.*").distinct()
    # Exact repeats of a chosen row share its key; the first of them stands for all.
    rows = packed(docs, doc_id, text).join(spread(chosen), KEY)
    return rows.groupBy(*KEY).agg(F.first("_row").alias("_row")).select("_row.*")
