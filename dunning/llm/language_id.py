"""Language identification by the nearest of a few centroids per language.

A text becomes a unit vector of TF-IDF weights of its letter bigrams and
trigrams. Each language has several centroids, since prose, tables and
headlines of one language differ; the nearest centroid by cosine decides, and
a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that letter n-grams are hashed to.
SIZE = 4096
_CHUNK = 1 << 20
#: ASCII characters other than letters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed bigram and trigram of letters occurs in the whole text; words are padded with spaces."""
    counts = np.zeros(SIZE)
    letters = b" ".join([b"", *text.lower().encode(errors="replace").translate(_LETTERS).split(), b""])
    for at in range(0, len(letters) - 2, _CHUNK):
        c = np.frombuffer(letters[at : at + _CHUNK + 2], np.uint8).astype(np.uint32)
        two = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77)
        three = two + c[2:] * np.uint32(0xC2B2AE3D)
        for code in (two, three):
            counts += np.bincount((code ^ code >> np.uint32(15)) % np.uint32(SIZE), minlength=SIZE)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Centroids as rows of unit length, the language of each, and the least cosine that is accepted."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: float

    def vector(self, text: str) -> np.ndarray:
        return _unit(np.log1p(gram_counts(text)) * self.idf)

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages:
            return "und", 0.0
        cosines = self.centroids @ self.vector(text)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that are far from each other."""
    centres = [0]
    nearest = vectors @ vectors[0]
    while len(centres) < min(k, len(vectors)):
        centres.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[centres[-1]])
    centroids = vectors[centres]
    for _ in range(rounds):
        owner = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([
            _unit(vectors[owner == i].sum(axis=0)) if (owner == i).any() else c for i, c in enumerate(centroids)
        ])
    return centroids


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 500,
    clusters: int = 4,
    slack: float = 0.5,
) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each language, chosen by the hash of their text.

    Rows without a language or without a letter teach nothing; a model that
    has learned nothing calls every text ``und``. ``slack``
    times the cosine that all but one in a thousand of the sampled texts
    reach is the least that is accepted later.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    # Copies of a text count once, so that a text with very many of them cannot fill or empty the sample.
    different = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(r["n"], 1) for r in rows.groupBy("lang").agg(different).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, SIZE)), np.ones(SIZE), 1.0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = [(t, x) for t, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()) if has_letter(t)]
            yield pa.record_batch([pa.array([x for _, x in kept], pa.string()),
                                   pa.array([np.log1p(gram_counts(t)).astype("<f4").tobytes() for t, _ in kept], pa.binary())], ["lang", "grams"])

    sample = sorted(tuple(r) for r in rows.where(place < share).distinct().mapInArrow(counted, "lang string, grams binary").collect())
    if not sample:
        return LanguageModel([], np.zeros((0, SIZE)), np.ones(SIZE), 1.0)
    grams = np.frombuffer(b"".join(g for _, g in sample), "<f4").reshape(-1, SIZE)
    idf = np.log((1 + len(grams)) / (1 + (grams > 0).sum(axis=0))) + 1
    vectors = _unit(grams * idf.astype(np.float32))
    labels = np.array([x for x, _ in sample])
    languages, centroids = [], []
    for name in sorted(set(labels.tolist())):
        own = _clusters(vectors[labels == name], clusters)
        languages += [name] * len(own)
        centroids.append(own)
    stacked = np.vstack(centroids)
    nearest = (vectors @ stacked.T).max(axis=1)
    return LanguageModel(languages, stacked.astype(np.float64), idf, slack * float(np.quantile(nearest, 0.001)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> F.Column:
    """A column (``lang``, ``score``, ``accepted``) for the texts of ``docs``.

    ``lang`` is the nearest centroid's language and ``score`` its cosine. A
    text that is NULL or has no letter is ``und`` with score 0. ``accepted``
    is false for those and for texts too far from every centroid.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("struct<lang string, score double, accepted boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            name, score = model.nearest(value) if has_letter(value) else ("und", 0.0)
            out.append({"lang": name, "score": score, "accepted": name != "und" and score >= model.least})
        return pa.array(out, kind)

    return predict(docs[text])
