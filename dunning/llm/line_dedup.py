"""Removal of lines that many documents share, such as menus, footers and cookie notices.

Only 16-byte line hashes travel: they are range-partitioned by hash and
document and sorted within each partition, so a line of any frequency spreads
over as many partitions as it needs. One pass over the sorted rows sees the
document that keeps the line first and marks the line's later rows. What comes
back per document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage
from dunning.llm.rows import KEY, keyed, packed

_LINE = "_line binary, _id bigint, _text_key bigint, _pos int"
_MARK = "_line binary, _id bigint, _text_key bigint, _pos int, _docs bigint"
_BATCH = 20_000


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == _BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), types)], names)
            block = []
    if block:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), types)], names)


def line_hashes(docs: DataFrame, min_chars: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points.

    A line's key is the line without white space at its ends and with A-Z in
    lower case; ``_line`` is the key's 128-bit hash and ``_pos`` the line's
    place in the text.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i, key, body in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2))):
                for pos, line in enumerate(body.split(b"\n")):
                    line = line.strip().lower()
                    if len(line) >= min_chars and (line.isascii() or len(line.decode(errors="replace")) >= min_chars):
                        yield xxhash.xxh128_digest(line), i, key, pos

    def hashed(batches):
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int32()]
        return _batches(lines(batches), ["_line", *KEY, "_pos"], types)

    return keyed(docs, doc_id, text).mapInArrow(hashed, _LINE)


def _marks(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[tuple]:
    """Walk rows sorted by line, then by document from the largest id down.

    Yields the rows to drop (``_docs`` NULL). A line at either end of the
    partition may go on in the next one: its undecided rows come with
    ``_docs`` 0, and one row with ``_pos`` NULL tells how many documents this
    partition has of it and which id is the largest.
    """
    line = keeper = last = None
    docs, first, held = 0, True, []

    def summary():
        return line, keeper, None, None, docs

    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if row[0] != line:
                if line is not None and first:
                    yield summary()
                first = line is None
                line, keeper, last, docs, held = row[0], row[1], row[1], 1, []
            elif row[1] != last:
                last, docs = row[1], docs + 1
                if docs == min_docs:
                    yield from ((*x, None) for x in held)
                    held = []
            if first:
                yield *row, 0
            elif row[1] != keeper:
                if docs >= min_docs:
                    yield *row, None
                else:
                    held.append(row)
    if line is not None:
        yield summary()
        yield from ((*x, 0) for x in held)


def keep_bitmaps(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """A bitmap of the lines to keep, for each document that loses some.

    A line key of at least ``min_chars`` code points found in at least
    ``min_docs`` documents stays only in the document with the largest id
    that holds it, there with all its lines. Rows that share an id count as
    one document; a NULL id counts as 0. ``_keep`` is a zlib-compressed bit
    per line, first line first, up to the last dropped line or a little further.
    """
    lines = line_hashes(docs, min_chars, doc_id, text)
    order = [F.col("_line"), F.col("_id").desc()]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "_text_key", "_pos")
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["_line", *KEY, "_pos", "_docs"]
    marks = cut_lineage(ranged.mapInArrow(lambda b: _batches(_marks(b, min_docs), names, types), _MARK))
    # Two rows per partition at most, so this side stays small at any size of the data.
    ends = marks.where("_pos IS NULL").groupBy("_line").agg(F.sum("_docs").alias("_n"), F.max("_id").alias("_keeper"))
    open_rows = marks.where("_pos IS NOT NULL AND _docs = 0").join(F.broadcast(ends.where(F.col("_n") >= min_docs)), "_line")
    dropped = marks.where("_pos IS NOT NULL AND _docs IS NULL").select(*KEY, "_pos").unionByName(
        open_rows.where("_id < _keeper").select(*KEY, "_pos")
    )
    return dropped.groupBy(*KEY).agg(F.collect_set("_pos").alias("_drop")).select(*KEY, _compress("_drop").alias("_keep"))


@F.arrow_udf(T.BinaryType())
def _compress(dropped: pa.Array) -> pa.Array:
    out = []
    for places in dropped.to_pylist():
        keep = np.ones(max(places) // 8 * 8 + 8, np.uint8)  # whole bytes
        keep[places] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StructType().add("text", "string").add("dropped", "long"))
def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if bitmap is None:
            out.append(None)
            continue
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = text.split("\n")
        kept = [x for i, x in enumerate(lines) if i >= len(keep) or keep[i]]
        out.append({"text": "\n".join(kept), "dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("dropped", pa.int64())]))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` as the struct ``_row``, with ``_kept`` (the text without the lines ``keep_bitmaps`` drops) and ``_dropped``.

    Texts without such a line, NULL ones included, stay as they are.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, doc_id, text)
    joined = packed(docs, doc_id, text).join(bitmaps, KEY, "left")
    body = F.col("_row").getField(text)
    done = joined.withColumn("_done", _apply(F.when(F.col("_keep").isNotNull(), body), F.col("_keep")))
    return done.select(
        "_row",
        F.when(F.col("_keep").isNull(), body).otherwise(F.col("_done.text")).alias("_kept"),
        F.coalesce("_done.dropped", F.lit(0)).cast("bigint").alias("_dropped"),
    )
