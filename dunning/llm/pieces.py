"""SentencePiece encoding and decoding that streams over texts of any length.

Encoding walks over the characters and keeps, for each, the last piece of the
best segmentation that ends there. Pieces have a bounded length, so only the
last few ends can still be built upon; as soon as the paths back from all of
them meet in one place, everything before it is final and its ids go out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "▁"
#: No piece has a space after another character, so spaces cut a text into parts that are encoded alone.
_PARTS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
#: A Python worker remembers the ids of at least this many parts that it met last, and of twice as many at most;
#: about 250 bytes each.
_CACHED = 300_000


class Pieces:
    """A vocabulary of pieces with scores.

    ``merges``: the vocabulary is a byte-pair one, where the two neighbours
    whose union scores highest are joined first; else the segmentation with
    the highest sum of scores is the best. ``byte_ids`` are the ids of the
    256 byte pieces that spell out characters without a piece.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool) -> None:
        self.scores, self.byte_ids, self.merges = scores, byte_ids, merges
        self.longest = max(map(len, scores), default=1)
        self.names = {i: piece for piece, (i, _) in scores.items()}
        self.sizes = {-1: 1, **{i: len(piece) for piece, (i, _) in scores.items()}}  # -1: a character without a piece
        self.parts: dict[str, bytes] = {}
        self.older_parts: dict[str, bytes] = {}
        self.pairs: defaultdict[int, dict[int, bool]] = defaultdict(dict)  # by left piece, then right piece
        self.edges: dict[tuple[int, bool], list[tuple[str, float]] | None] = {}
        self.tree: dict[str, list] = {}  # by character: the piece that ends there or None, and what can follow
        for piece, (i, _) in scores.items():
            follow = self.tree
            for char in piece:
                node = follow.setdefault(char, [None, {}])
                follow = node[1]
            node[0] = i

    @classmethod
    @lru_cache(maxsize=2)
    def load(cls, model: bytes) -> Pieces:
        """The vocabulary of a model file's content; a worker process loads it once."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        scores = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in plain}
        return cls(scores, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], proto.trainer_spec.model_type == 2)

    def _edge(self, piece: int, right: bool) -> list[tuple[str, float]] | None:
        """What stands at one end of a piece while it is joined from its characters.

        Each entry has the score of the union that ends it. None: joining the
        characters gives something else than this piece.
        """
        if (piece, right) not in self.edges:
            symbols, at, seen = list(self.names[piece]), -right, []
            while True:
                unions = [(-self.scores[u][1], i) for i in range(len(symbols) - 1) if (u := symbols[i] + symbols[i + 1]) in self.scores]
                if not unions:
                    break
                cost, i = min(unions)
                if i == (len(symbols) - 2 if right else 0):
                    seen.append((symbols[at], -cost))
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self.edges[piece, right] = [*seen, (symbols[at], -np.inf)] if len(symbols) == 1 else None
        return self.edges[piece, right]

    def _stand(self, left: int, right: int) -> bool:
        """Whether two pieces can be neighbours: no union across their border would have come first."""
        a, b = None if left < 0 else self._edge(left, True), self._edge(right, False)
        if b is None or left < 0:
            return b is not None
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            union = self.scores.get(x + y)
            if union and union[1] > x_ends and union[1] >= y_ends:
                return False
            if x_ends == y_ends == -np.inf:
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def segments(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The best segmentation of ``text`` as (piece id or -1, begin, end), in order.

        -1 stands for a character without a piece.
        """
        longest, pairs, tree, n = self.longest, self.pairs, self.tree, len(text)
        done = 0  # everything before is final
        back = {0: -1}  # for every end in reach since: the last piece of the best path there
        sums = None if self.merges else {0: 0.0}
        for begin in range(n):
            last, end, follow = back[begin], begin, tree
            stands = pairs[last]
            for char in text[begin : begin + longest]:
                node = follow.get(char)
                if node is None:
                    break
                end += 1
                piece, follow = node
                if piece is None:
                    continue
                if sums is not None:
                    total = sums[begin] + self.scores[self.names[piece]][1]
                    if total > sums.get(end, -np.inf):
                        back[end], sums[end] = piece, total
                elif end not in back:
                    stand = stands.get(piece)
                    if stand is None:
                        stand = stands[piece] = self._stand(last, piece)
                    if stand:
                        back[end] = piece
            if begin + 1 not in back:
                back[begin + 1] = -1
                if sums is not None:
                    sums[begin + 1] = sums[begin] - 1e6
            if begin - done > 4 * longest:
                alive = {e for e in range(begin + 1, begin + longest + 1) if e in back}
                while len(alive) > 1:
                    end = max(alive)
                    alive.remove(end)
                    alive.add(max(done, end - self.sizes[back[end]]))
                meet = alive.pop()
                if done < meet <= begin:
                    yield from self._path(back, done, meet)
                    back = {k: v for k, v in back.items() if k >= meet}
                    done = meet
        yield from self._path(back, done, n)

    def _path(self, back: dict[int, int], begin: int, end: int) -> list[tuple[int, int, int]]:
        path, sizes = [], self.sizes
        while end > begin:
            piece = back[end]
            start = end - sizes[piece]
            path.append((piece, start, end))
            end = start
        return path[::-1]

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part) or self.older_parts.get(part)
        if ids is None:
            found: list[int] = []
            for piece, begin, end in self.segments(part):
                if piece >= 0:
                    found.append(piece)
                else:
                    found += [self.byte_ids[b] for b in part[begin:end].encode(errors="replace")]
            ids = np.array(found, "<i4").tobytes()
        if len(part) <= 64:
            if len(self.parts) >= _CACHED:
                self.parts, self.older_parts = {}, self.parts
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text; none for an empty one."""
        if not text:
            return np.zeros(0, "<i4")
        marked = _SPACE + text.replace(" ", _SPACE)
        known, part = self.parts.get, self._part
        return np.frombuffer(b"".join([known(p) or part(p) for p in _PARTS.findall(marked)]), "<i4")


@lru_cache(maxsize=2)
def _spellings(model: bytes) -> list[bytes]:
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = []
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        byte = bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else None
        out.append(b"" if sp.is_control(i) else byte or piece.replace(_SPACE, " ").encode())
    return out


def _encoded(pieces: Pieces, texts: pa.Array) -> pa.ListArray:
    ids = [pieces.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def _decoded(model: bytes, rows: pa.ListArray) -> Iterator[str]:
    spell = _spellings(model).__getitem__
    for row in rows:
        text = b"".join(map(spell, row.values.to_numpy().tolist() if row.is_valid else ())).decode(errors="replace")
        yield text[1:] if text[:1] == " " else text


def encode_texts(text: Column, model: bytes) -> Column:
    """The piece ids of each whole text, as ``array<int>``; NULL and empty texts have none.

    ``model`` is the content of a SentencePiece model file whose normaliser
    changes nothing but spaces.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(Pieces.load(model), texts)

    return encode(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that piece ids spell; NULL or no ids: an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(_decoded(model, rows), pa.string())

    return decode(ids)


def encode_and_verify(text: Column, model: bytes) -> Column:
    """``ids`` as ``encode_texts`` gives them, and ``round_trip``: whether decoding them gives the text again.

    The space sign itself decodes to a space. Both happen in one Python
    worker, so ids do not travel to a second one.
    """

    @F.arrow_udf("struct<ids array<int>, round_trip boolean>")
    def verify(texts: pa.Array) -> pa.Array:
        ids = _encoded(Pieces.load(model), texts)
        same = [(t.as_py() or "").replace(_SPACE, " ") == d for t, d in zip(texts, _decoded(model, ids))]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return verify(text)
