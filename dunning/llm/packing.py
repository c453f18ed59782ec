"""Packs tokenised documents into training sequences of one length.

Documents are cut into windows; what is left of each is shorter than a window.
All ways to fill a window with up to three of those lengths are listed, and a
non-negative least squares fit to the histogram of lengths tells how often to
use each. Counts are rounded as far as there are documents. The pieces that
remain are laid end to end and cut where a sequence is full, so no window is
padded; the last, unfilled one becomes sequences of 512, 256, ... tokens.

Only the histogram comes to the driver. The plan says where the n-th piece of
a length goes, and its size depends on the window alone.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.lineage import cut_lineage

_SHIFT = 44  # a piece's length and its rank among the pieces of that length, in one number
#: How the vocabulary's tokenizer splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Documents whose pieces are handed on at once.
_STEP = 256


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill ``window`` with two or three of the lengths marked in ``present``, as rows of ascending lengths with 0 for none."""
    lengths = np.flatnonzero(present[:window])
    lengths = lengths[lengths > 0]
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    c = window - a - b
    fits = (a <= b) & ((c == 0) | (c >= b))
    a, b, c = a[fits], b[fits], c[fits]
    fits = (c == 0) | present[c]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(ways: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each way so that the lengths used come nearest to ``histogram``, none below zero.

    Multiplicative updates keep every count positive and lower the squared error each time.
    """
    wanted = histogram.astype(np.float64)
    wanted[0] = 0
    counts, aim = np.ones(len(ways)), wanted[ways].sum(axis=1)
    for _ in range(rounds):
        used = np.bincount(ways.ravel(), np.repeat(counts, 3), len(wanted))
        used[0] = 0
        counts *= aim / np.maximum(used[ways].sum(axis=1), 1e-12)
    return counts


def rounded(ways: np.ndarray, counts: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """``counts`` in whole numbers for which there are pieces; fractions are carried on to the next way."""
    whole, left = np.diff(np.round(np.cumsum(counts)), prepend=0).astype(np.int64), histogram.copy()
    for i in np.argsort(-whole, kind="stable").tolist():
        lengths, times = np.unique(ways[i][ways[i] > 0], return_counts=True)
        if not whole[i]:
            break
        whole[i] = min(whole[i], (left[lengths] // times).min())
        left[lengths] -= whole[i] * times
    return whole


class PackingPlan:
    """Says for every piece, by its length and its rank among the pieces of that length, where it goes."""

    def __init__(self, histogram: np.ndarray, window: int):
        """``histogram[n]`` is the number of pieces of ``n`` tokens, for n from 0 (unused) to ``window``."""
        self.window = window
        ways = combinations(histogram > 0, window)
        times = rounded(ways, repeat_counts(ways, histogram), histogram)
        # A whole window fills a sequence by itself.
        ways, times = np.vstack([[window, 0, 0], ways[times > 0]]), np.append(histogram[window], times[times > 0])
        first = np.cumsum(times) - times
        way, slot = np.nonzero(ways)
        length, n = ways[way, slot], times[way]
        order = np.argsort(length, kind="stable")
        length, n, way, slot = length[order], n[order], way[order], slot[order]
        self.used = np.bincount(length, n, window + 1).astype(np.int64)
        before = np.cumsum(n) - n - (np.cumsum(self.used) - self.used)[length]
        self.key = (length << _SHIFT) + before
        self.first, self.offset = first[way] - before, (np.cumsum(ways, axis=1) - ways)[way, slot]
        # The rest, longest pieces first, end to end.
        self.sequences = int(times.sum())
        tokens = (histogram - self.used) * np.arange(window + 1)
        self.base = np.cumsum(tokens[::-1])[::-1] - tokens
        self.full = int(tokens.sum()) // window
        rest = int(tokens.sum()) % window
        powers = [1 << i for i in range(rest.bit_length())[::-1] if rest >> i & 1]
        self.tail = np.cumsum([self.full * window, *powers])

    def _sequence(self, at: np.ndarray) -> np.ndarray:
        """The sequence, from 0, that holds a token of the rest."""
        return np.where(at < self.full * self.window, at // self.window, self.full + np.searchsorted(self.tail, at, "right") - 1)

    def _begin(self, sequence: np.ndarray) -> np.ndarray:
        return np.where(sequence < self.full, sequence * self.window, self.tail[np.clip(sequence - self.full, 0, len(self.tail) - 1)])

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """The parts that the pieces go in: number of the piece, first token in it, tokens, sequence and offset there."""
        piece, whole = np.arange(len(length)), rank < self.used[length]
        slot = np.searchsorted(self.key, (length[whole] << _SHIFT) + rank[whole], "right") - 1
        kept = piece[whole], np.zeros(len(slot), np.int64), length[whole], self.first[slot] + rank[whole], self.offset[slot]
        piece, length, rank = piece[~whole], length[~whole], rank[~whole]
        at = self.base[length] + (rank - self.used[length]) * length
        first = self._sequence(at)
        parts = self._sequence(at + length - 1) - first + 1
        again = np.repeat(np.arange(len(piece)), parts)
        sequence = first[again] + np.arange(len(again)) - (np.cumsum(parts) - parts)[again]
        start, end = self._begin(sequence), self._begin(sequence + 1)
        begin, stop = np.maximum(at[again], start), np.minimum((at + length)[again], end)
        cut = piece[again], begin - at[again], stop - begin, self.sequences + sequence, begin - start
        return tuple(np.concatenate(x) for x in zip(kept, cut))


@lru_cache(maxsize=1)
def byte_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file with a token in base64 and its id in each line; kept from task to task of a worker."""
    ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={})


def _ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The number of equal values before each one, those counted in ``seen`` included; ``seen`` is brought up to date."""
    order = np.argsort(values, kind="stable")
    ordered, out = values[order], np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(values, minlength=len(seen))
    return out


def pack_documents(
    docs: DataFrame, ranks: bytes, window: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Lay the ids of all documents, each ended by ``end_id``, out in sequences of ``window`` tokens.

    ``ranks`` is the vocabulary, as ``byte_tokenizer`` takes it. A NULL or empty
    text is ``end_id`` alone. Returns one row per piece: the columns
    ``doc_id``, ``start`` (tokens of its document before it), ``ids`` (little-endian
    unsigned 32-bit), ``length``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Rows that repeat, or share an id, are packed each for itself. Every sequence
    is full but at most one per power of two below the window, which holds as many.
    """
    model = docs.sparkSession.sparkContext.broadcast(ranks)
    # Two bytes hold an id of most vocabularies.
    dtype = np.dtype("<u2" if byte_tokenizer(ranks).n_vocab <= 1 << 16 else "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, width = byte_tokenizer(model.value).encode_ordinary, np.zeros(window + 1, np.int64), dtype.itemsize
        for whole in batches:
            for b in (whole.slice(i, _STEP) for i in range(0, len(whole), _STEP)):
                ids = [np.array([*encode(t or ""), end_id], dtype).tobytes() for t in b.column(2).to_pylist()]
                tokens = np.array([len(x) // width for x in ids])
                pieces = [x[i : i + window * width] for x in ids for i in range(0, len(x), window * width)]
                row = np.repeat(np.arange(len(ids)), -(-tokens // window))
                length = np.array([len(x) // width for x in pieces])
                start = _ranks(row, np.zeros(len(ids), np.int64)) * window
                yield pa.record_batch(
                    [b.column(0).take(pa.array(row)), b.column(1).take(pa.array(row)), *map(pa.array, (start, length, _ranks(length, seen), tokens[row])), pa.array(pieces, pa.binary())],
                    [*names, "start", "length", "place", "doc_tokens", "ids"],
                )

    source = docs.select(docs[doc_id].alias("doc_id"), F.spark_partition_id().alias("part"), docs[text].cast("string").alias("text"))
    names = ["doc_id", "part"]
    schema = T.StructType([source.schema[n] for n in names])
    for name in ("start", "length", "place", "doc_tokens"):
        schema = schema.add(name, "long")
    # Saved, so that the counts and the rows come from the same parts.
    pieces = cut_lineage(source.mapInArrow(encoded, schema.add("ids", "binary")))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(window + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r.length] = r.n
    plan = docs.sparkSession.sparkContext.broadcast(PackingPlan(histogram, window))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), ["length", "part"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, start = b.column(1).to_pylist(), b.column(2).to_numpy()
            piece, begin, size, sequence, offset = plan.value.places(b.column(3).to_numpy(), b.column(4).to_numpy())
            cut = [np.frombuffer(ids[i], dtype, n, at * dtype.itemsize).astype("<u4").tobytes() for i, at, n in zip(piece.tolist(), begin.tolist(), size.tolist())]
            row = pa.array(piece)
            yield pa.record_batch(
                [b.column(0).take(row), pa.array(start[piece] + begin), pa.array(cut, pa.binary()), pa.array(size), b.column(5).take(row), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"],
            )

    out = T.StructType([source.schema["doc_id"]]).add("start", "long").add("ids", "binary")
    for name in ("length", "doc_tokens", "sequence_id", "offset"):
        out = out.add(name, "long")
    return ranked.select("doc_id", "ids", "start", "length", (F.col("before") + F.col("place")).alias("rank"), "doc_tokens").mapInArrow(placed, out)
