"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut in two halves and each half is put to the nearest of K
centroids, so K x K cells are told apart for the price of 2 K comparisons. A
query visits cells in order of their summed distance until they hold enough
vectors, which are then compared exactly.

Cells that follow each other share a block of bounded size, and a query is sent
once to each block that holds a cell of its own, with the distance that its
cells reach, so vectors travel once and queries once per block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage

#: Vectors in one block, and queries that a task holds against it.
_BLOCK = 1 << 15
_QUERIES = 1 << 15
#: Queries compared with a block at a time.
_STEP = 32


@dataclass
class MultiIndex:
    """The centroids of both halves and, by cell (first x K + second), its vectors.

    ``different`` counts equal vectors once; ``begin`` and ``parts`` are the
    first block with vectors of the cell and the number of such blocks.
    """

    first: np.ndarray
    second: np.ndarray
    different: np.ndarray | None = None
    begin: np.ndarray | None = None
    parts: np.ndarray | None = None

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distances of both halves of each vector to the centroids."""
        half = vectors.shape[1] // 2
        return _distances(vectors[:, :half], self.first), _distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def count(self, different: np.ndarray, rows: np.ndarray) -> None:
        """Take the number of vectors in each cell and lay the cells out in blocks."""
        ends = np.cumsum(rows)
        self.different, self.begin = different, (ends - rows) // _BLOCK
        self.parts = np.where(rows > 0, (ends - 1) // _BLOCK - self.begin + 1, 0)

    def visit(self, vector: np.ndarray, enough: int) -> tuple[list[int], float]:
        """The cells nearest to a vector that hold at least ``enough`` different vectors, or all cells; and how far they reach."""
        a, b = (d[0] for d in self.halves(vector[None, :]))
        by_a, by_b = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
        a, b, different = np.sort(a).tolist(), np.sort(b).tolist(), self.different
        heap, found, held, reach = [(a[0] + b[0], 0, 0)], [], 0, 0.0
        while heap and held < enough:
            reach, i, j = heapq.heappop(heap)
            cell = by_a[i] * len(b) + by_b[j]
            if different[cell]:
                found.append(cell)
                held += int(different[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return found, reach

    def blocks(self, cells: list[int]) -> np.ndarray:
        """The blocks that hold vectors of the cells."""
        begin, parts = self.begin[cells], self.parts[cells]
        return np.unique(np.concatenate([begin[parts > i] + i for i in range(parts.max(initial=0))] or [begin]))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of both, up to rounding."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    x = np.unique(x, axis=0)
    centroids = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(rounds):
        owner = _distances(x, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, x)
        n = np.bincount(owner, minlength=len(centroids))[:, None]
        centroids = np.where(n > 0, sums / np.maximum(n, 1), centroids)
    return centroids


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (floats as they are, other numbers as doubles) of the rows that can be compared.

    Left out are vectors that are NULL, all zero, or hold a NULL or
    non-finite number, and those of another length than most.
    """
    floats = table.schema[vector].dataType == T.ArrayType(T.FloatType(), table.schema[vector].dataType.containsNull)
    v = table[vector] if floats else table[vector].cast("array<double>")
    rows = table.select(table[vec_id].cast("bigint").alias("id"), v.alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def build_index(rows: DataFrame, sample: int = 20_000, per_cell: int = 16, most_centroids: int = 128) -> tuple[MultiIndex, DataFrame]:
    """The index of ``rows`` (``id``, ``vector``; at least one) and the rows with their ``cell`` and ``block``.

    The centroids are learned from the ``sample`` rows with the smallest hash
    of their id; every row is indexed. K is chosen so that a cell holds about
    ``per_cell`` rows, ``most_centroids`` at most, which bounds what all tasks hold.
    """
    n = rows.count()
    learned = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow().column(0))
    half, k = learned.shape[1] // 2, int(np.clip(round((n / per_cell) ** 0.5), 1, most_centroids))
    index = MultiIndex(_centroids(learned[:, :half], k), _centroids(learned[:, half:], k))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for b in batches:
            if len(b):
                place = pa.array(np.arange(seen, seen + len(b)))
                seen += len(b)
                yield pa.record_batch([*b.columns, pa.array(index.cells(_matrix(b.column(1))), pa.int64()), place], ["id", "vector", "cell", "place"])

    schema = T.StructType([*rows.schema]).add("cell", "long").add("place", "long")
    entries = cut_lineage(rows.mapInArrow(placed, schema))
    # Equal vectors are merged before they are counted, so that a very common one does not use up a query's visits.
    merged = entries.groupBy("cell", F.xxhash64("vector").alias("hash")).agg(F.count("*").alias("n"))
    sizes = np.zeros((2, len(index.first) * len(index.second)), np.int64)
    for row in merged.groupBy("cell").agg(F.count("*").alias("different"), F.sum("n").alias("n")).collect():
        sizes[:, row["cell"]] = row["different"], row["n"]
    index.count(*sizes)

    @F.arrow_udf("bigint")
    def block(cells: pa.Array, places: pa.Array) -> pa.Array:
        c = cells.to_numpy()
        return pa.array(index.begin[c] + places.to_numpy() % index.parts[c])

    return index, entries.select("id", "vector", "cell", block("cell", "place").alias("block"))


def _nearest(query: int, vector: np.ndarray, rough: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The exact ``k`` nearest of the vectors whose ``rough`` squared distance is finite, ties going to the smaller id."""
    rough[ids == query] = np.inf
    limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
    slack = 1e-9 * (1 + float(vector @ vector) + (limit if np.isfinite(limit) else 0))  # far above any rounding
    near = np.flatnonzero((rough <= limit + slack) & np.isfinite(rough))
    score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
    return [(query, int(ids[near[i]]), float(score[i])) for i in np.lexsort((ids[near], score))[:k]]


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, share: float = 0.6, least: int = 4096) -> DataFrame:
    """The ``k`` nearest candidates found for every query, by Euclidean distance in double precision.

    Both tables have ``id`` and ``vector``, as ``usable_vectors`` returns
    them; repeated rows count once. A query visits cells until they hold
    ``share`` of the different candidates and ``least`` of them (all, if there
    are fewer), and is not compared with candidates of its own id. Vectors without clusters need a large share: of 50,000
    random ones with 64 numbers, half finds 95 in 100 neighbours. Clustered
    ones need far less. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties going to the smaller id.
    """
    spark = candidates.sparkSession
    if candidates.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index, entries = build_index(candidates)
    shared, enough = spark.sparkContext.broadcast(index), max(int(np.ceil(share * index.different.sum())), least)
    queries = queries.distinct()
    groups = -(-queries.count() // _QUERIES) or 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, vector in enumerate(_matrix(b.column(1)) if len(b) else ()):
                cells, reach = shared.value.visit(vector, enough)
                blocks = shared.value.blocks(cells)
                row = b.slice(i, 1).take(pa.array([0] * len(blocks)))
                yield pa.record_batch([*row.columns, pa.array([reach] * len(blocks)), pa.array(blocks)], ["id", "vector", "reach", "block"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            ids, vectors, cells = held.column("id").to_numpy(), _matrix(held.column("vector")), held.column("cell").to_numpy()
            if len(np.unique(ids)) < len(ids):
                once = np.unique(np.column_stack([ids.view(np.float64), vectors]).view(np.int64), axis=0, return_index=True)[1]
                ids, vectors, cells = ids[once], vectors[once], cells[once]
            first, second = np.divmod(cells, len(shared.value.second))
            names, places, reach = asked.column("id").to_pylist(), _matrix(asked.column("vector")), asked.column("reach").to_numpy()
            for at in range(0, len(names), _STEP):
                some = places[at : at + _STEP]
                a, b = shared.value.halves(some)
                rough = _distances(some, vectors)
                rough[a[:, first] + b[:, second] > reach[at : at + _STEP, None] * (1 + 1e-9) + 1e-12] = np.inf
                for i, vector in enumerate(some):
                    out += _nearest(names[at + i], vector, rough[i], ids, vectors, k)
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    schema = T.StructType([*queries.schema]).add("reach", "double").add("block", "long")
    asked = queries.mapInArrow(visits, schema).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    held = entries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    scored = asked.groupBy("block", "group").cogroup(held.groupBy("block", "group")).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
