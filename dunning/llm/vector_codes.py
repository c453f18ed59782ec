"""Compresses vectors to one byte per part by exact integer arithmetic.

A vector is cut into parts and each part is coded by the nearest of up to 256
codebook entries. All numbers are integers, so codes do not depend on the
order of rows or on the machine. Distances need the products of all parts and
entries, which BLAS computes in double precision: integers are split into
limbs so small that no product sum passes 2**53, and the limbs' products are
put together as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage

#: Vectors compared at a time.
_STEP = 4096


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as limbs of ``bits`` bits, lowest first; the last one has the sign."""
    limbs = []
    while np.abs(x).max(initial=0) > 1 << bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact where the result fits 64 bits."""
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` for each row of ``parts``, and its squared distance."""
    away = (book * book).sum(axis=1) - 2 * exact_products(parts, book)
    entry = away.argmin(axis=1)
    return entry, away[np.arange(len(parts)), entry] + (parts * parts).sum(axis=1)


def _cut(vectors: pa.Array, parts: int) -> np.ndarray:
    """The parts of every vector (part, vector, component), the last one filled up with zeros."""
    whole = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def whole_vectors(table: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``_row`` (all other columns) and ``_vector``, each component x as the integer ``floor(scale * x)``.

    Rows whose vector is NULL or holds a NULL or non-finite number are left
    out. ``_vector`` is NULL where a vector has another length than most, or
    numbers so large that distances could pass 64 bits.
    """
    v = F.col("_v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = F.struct(*[table[c] for c in table.columns if c != vector]).alias("_row")
    rows = table.select(others, table[vector].cast("array<double>").alias("_v")).where(F.coalesce(fine, F.lit(False)))
    common = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = common.n if common else 0
    limit = (2.0**61 / max(n, 1)) ** 0.5
    usable = (F.size(v) == n) & (n > 0) & F.forall(v, lambda x: F.abs(x * scale) < limit)
    return rows.select("_row", F.when(usable, F.transform(v, lambda x: F.floor(x * scale).cast("int"))).alias("_vector"))


def fit_codebooks(rows: DataFrame, order: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """The codebooks (part, entry, component) of ``rows``, as ``whole_vectors`` returns them; None without any vector.

    They start as the ``entries`` vectors with the smallest ``order``, one of
    the other columns (NULL: last, ties to the smaller vector). Each round puts every part to its nearest entry and moves each
    entry to the mean of its parts, rounded down. An entry without parts
    stays. A task returns only its sums by entry.
    """
    rows = rows.where("_vector IS NOT NULL")
    first = rows.orderBy(F.col(f"_row.{order}").asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return None
    books = _cut(first, parts)
    size = books.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for whole in batches:
            for b in (whole.slice(i, _STEP) for i in range(0, len(whole), _STEP)):
                for p, x in enumerate(_cut(b.column(0), parts)):
                    entry, _ = nearest_entries(x, books[p])
                    n[p] += np.bincount(entry, minlength=len(n[p]))
                    np.add.at(sums[p], entry, x)
        part, entry = np.nonzero(n)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    for _ in range(rounds):
        found = rows.select("_vector").mapInArrow(summed, "part long, entry long, n long, sums array<bigint>")
        total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
        moved = books.copy()
        for r in total.collect():
            moved[r.part, r.entry] = np.array(r.sums, np.int64) // r.n
        books = moved
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``_row``, ``_code`` (a byte per part) and ``_error``, the squared distance to the coded vector; both NULL without a vector."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in (whole.slice(i, _STEP) for i in range(0, len(whole), _STEP)):
                vectors = b.column(1)
                at = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
                found = [nearest_entries(x, shared.value[p]) for p, x in enumerate(_cut(vectors.drop_null(), len(shared.value)))] if len(at) else []
                codes, errors = [None] * len(b), [None] * len(b)
                if found:
                    bytes_ = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                    for i, code, error in zip(at.tolist(), bytes_, sum(e for _, e in found).tolist()):
                        codes[i], errors[i] = code.tobytes(), error
                yield pa.record_batch([b.column(0), pa.array(codes, pa.binary()), pa.array(errors, pa.int64())], ["_row", "_code", "_error"])

    schema = T.StructType([rows.schema["_row"]]).add("_code", "binary").add("_error", "long")
    return rows.select("_row", "_vector").mapInArrow(coded, schema)


def compress_vectors(
    table: DataFrame, order: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray | None]:
    """The coded rows of ``table``, as ``encode_vectors`` returns them, and the codebooks they are coded by (None without any vector)."""
    rows = cut_lineage(whole_vectors(table, vector, scale))
    books = fit_codebooks(rows, order, parts, entries, rounds)
    if books is None:
        return rows.select("_row", F.lit(None).cast("binary").alias("_code"), F.lit(None).cast("bigint").alias("_error")), None
    return encode_vectors(rows, books), books
