"""Plain single-machine versions of the jobs, slow and direct, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def license_places(text: str | None, phrases: dict[str, str]) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels."""
    w = words(text)
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(w), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def repeated_lines(docs: list[tuple[int, str | None]]) -> list[tuple]:
    """doc_id, n_lines, n_dropped, kept_sha256 of each row; documents without an id count as one, with id 0."""
    key = lambda line: line.strip(" \t\n\r\v\f").translate(UPPER)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i or 0)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or (i or 0) == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def simhash(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not w:
        return 0
    grams = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints: list[tuple[int | None, int]], bits: int = 3) -> dict[int, int | None]:
    """fingerprint: the smallest id in reach, comparing all pairs; None where no row in reach has one."""
    ids = {}
    for i, fp in fingerprints:
        ids[fp] = min(np.inf if i is None else i, ids.get(fp, np.inf))
    fps = np.array(list(ids), np.uint64)
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, fp in enumerate(fps):
        for j in np.flatnonzero(np.bitwise_count(fps[i + 1 :] ^ fp) <= bits):
            root[find(i)] = find(i + 1 + int(j))
    least = {}
    for i, fp in enumerate(fps.tolist()):
        least[find(i)] = min(ids[fp], least.get(find(i), ids[fp]))
    return {fp: None if least[find(i)] == np.inf else least[find(i)] for i, fp in enumerate(fps.tolist())}


def leaks(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> list[tuple]:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated of each row."""
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for p in range(len(w) - size + 1):
                if own := windows.get(tuple(w[p : p + size])):
                    hit |= {*range(p, p + size)}
                    found |= own
        out.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def url_rule(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    """host, path, rule, verdict (None without a rule)."""
    host = path = ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.translate(UPPER), slash + path
    fits = [(len(r), r, v) for v, r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return (host, path, *max(fits, default=(0, None, None))[1:])


def captures(pages: list[tuple[int, str | None]]) -> list[tuple]:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of each row."""
    first = {}
    for i, html in pages:
        if len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    return [(i, len((h or "").encode()), sha(h or ""), *(("response", None) if first.get(h, i) == i else ("revisit", first[h]))) for i, h in pages]


def neighbours(vectors: dict[int, list[float]], queries: list[int], k: int = 10) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids.tolist()], np.float64)
    out = {}
    for q in queries:
        score = np.sqrt(((table - np.array(vectors[q], np.float64)) ** 2).sum(axis=1))
        out[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, score)) if ids[i] != q][:k]
    return out


def crc(text: str | None) -> int:
    return zlib.crc32((text or "").encode())


def compressed(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[list[tuple], list]:
    """(vec_id, code, error, label_error) of each row (vec_id, vector, label), and the codebooks, in Python's own integers."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(cut(v, p), book)[1]].append(cut(v, p))
            for k, own in members.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    out, labels = [], defaultdict(int)
    for i, v, label in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label))
        labels[label] += out[-1][2]
    return [(i, code, error, labels[label]) for i, code, error, label in out], books


def near(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spellings(counts: dict[str, int], times: int = 10) -> set[tuple]:
    """word, form, root, n, n_near, form_n of each word, comparing all pairs."""
    found = {}
    for word, n in counts.items():
        others = [(-m, other) for other, m in counts.items() if near(word, other)]
        best = min(others, default=(0, None))
        found[word] = (best[1] if others and -best[0] >= times * n else None, len(others))
    out = set()
    for word, (form, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        out.add((word, form, root, counts[word], n_near, counts.get(form)))
    return out
