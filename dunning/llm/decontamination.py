"""Finds documents that hold passages of a benchmark, by winnowing.

Every run of 10 words has 6 hashes of 5 words, and its smallest one stands for
it. Equal runs have equal smallest hashes, so comparing those misses no shared
run. The benchmark's hashes form a bit table of fixed size that all tasks
hold; runs whose hash is in it go on as text and are joined with the
benchmark's own runs, which removes chance hits and names the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.functions.lineage import cut_lineage
from dunning.llm.rows import KEY, WORDS, keyed

#: Bits of the table of benchmark hashes; 4 MB at any size of the benchmark.
TABLE_BITS = 1 << 25
_BLOCK = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` consecutive word hashes."""
    n = len(hashes) - words + 1
    total = np.full(n, words, np.uint64)
    for i in range(words):
        total = (total ^ hashes[i : i + n]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def window_hashes(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For every window, the smallest hash of its runs of ``gram`` words."""
    grams = _run_hashes(hashes, gram)
    n = len(hashes) - window + 1
    least = grams[:n].copy()
    for i in range(1, window - gram + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _item_windows(items: DataFrame, item_id: str, text: str, window: int, gram: int) -> DataFrame:
    """Every window of the benchmark: its text, its number of words, its item and its hash's place in the table."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for item, body in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = (body or b"").translate(WORDS).split()
                if not words:
                    continue
                size = min(len(words), window)
                hashes = _word_hashes(words)
                least = window_hashes(hashes, window, gram) if size == window else _run_hashes(hashes, size)
                for i, place in enumerate((least % np.uint64(TABLE_BITS)).tolist()):
                    found.append({"_window": b" ".join(words[i : i + size]), "_size": size, "_item": item, "_place": place})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    item = items[item_id].cast("string").alias("_item")
    schema = pa.schema([("_window", pa.binary()), ("_size", pa.int32()), ("_item", pa.string()), ("_place", pa.int64())])
    rows = items.select(item, items[text].cast("binary").alias("_bytes"))
    return rows.mapInArrow(windows, "_window binary, _size int, _item string, _place bigint").distinct()


def _table(windows: DataFrame) -> bytes:
    """The bit table: at most ``TABLE_BITS / 2**15`` blocks of 4 kB come to the driver."""
    blocks = windows.groupBy(F.expr(f"_place div {_BLOCK}").alias("block")).agg(
        F.bitmap_construct_agg(F.col("_place") % _BLOCK).alias("bits")
    )
    table = bytearray(TABLE_BITS // 8)
    for row in blocks.collect():
        table[row.block * _BLOCK // 8 : (row.block + 1) * _BLOCK // 8] = row.bits
    return bytes(table)


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Which words of each document also stand in a benchmark item, ``window`` or more in a row.

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case. An item of fewer than ``window`` words counts where all of it
    stands; an item without words counts nowhere. Returns the row key with

    * ``_words``: the number of words (NULL text: 0),
    * ``_spans``: the windows found, as (start, size) counted in words, or NULL,
    * ``_items``: the ids, as text, of the items they come from, or NULL.

    Rows that repeat in ``docs`` repeat in the result.
    """
    windows = cut_lineage(_item_windows(items, item_id, item_text, window, gram))
    short = sorted(r[0] for r in windows.select("_size").where(F.col("_size") < window).distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_table(windows))
    schema = pa.schema([("_id", pa.int64()), ("_text_key", pa.int64()), ("_words", pa.int64()),
                        ("_start", pa.int64()), ("_size", pa.int32()), ("_window", pa.binary())])

    def in_table(hashes: np.ndarray) -> list[int]:
        bits = np.frombuffer(table.value, np.uint8)
        place = (hashes % np.uint64(TABLE_BITS)).astype(np.int64)
        return np.flatnonzero((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1).tolist()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, key, body in zip(*(b.column(k).to_pylist() for k in range(3))):
                words = body.translate(WORDS).split()
                hashes = _word_hashes(words)
                found = [(None, None, None)]
                if len(words) >= window:
                    found += [(p, window, b" ".join(words[p : p + window])) for p in in_table(window_hashes(hashes, window, gram))]
                for size in short:
                    if len(words) >= size:
                        found += [(p, size, b" ".join(words[p : p + size])) for p in in_table(_run_hashes(hashes, size))]
                start, size, run = zip(*found)
                n = len(found)
                # The first row of a document only carries its number of words.
                yield pa.record_batch([pa.array([i] * n), pa.array([key] * n), pa.array([len(words)] + [None] * (n - 1), pa.int64()),
                                       pa.array(start, pa.int64()), pa.array(size, pa.int32()), pa.array(run, pa.binary())], schema=schema)

    rows = cut_lineage(keyed(docs, doc_id, text).mapInArrow(
        candidates, "_id bigint, _text_key bigint, _words bigint, _start bigint, _size int, _window binary"))
    found = rows.where("_window IS NOT NULL").select(*KEY, "_start", "_window")
    hits = (
        found.join(windows.select("_window", "_size", "_item").distinct(), "_window")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("_start", "_size")).alias("_spans"), F.collect_set("_item").alias("_items"))
    )
    return rows.where("_words IS NOT NULL").select(*KEY, "_words").join(hits, KEY, "left")


def words_hit(spans: str = "_spans") -> F.Column:
    """The number of different words that the (start, size) spans cover; NULL: 0."""
    begin = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit"))

    def add(seen, span):
        end = F.greatest(seen["end"], span["_start"] + span["_size"])
        new = end - F.greatest(seen["end"], span["_start"])
        return F.struct(end.alias("end"), (seen["hit"] + new).alias("hit"))

    return F.coalesce(F.aggregate(F.sort_array(F.col(spans)), begin, add, lambda s: s["hit"]), F.lit(0))
