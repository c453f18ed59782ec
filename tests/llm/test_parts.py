"""The pieces that the jobs are made of: links between fingerprints, languages, neighbours, segmentation, signatures."""

import random
from itertools import product

import brute
import numpy as np
from pyspark.sql import functions as F

from dunning.llm import license_rules, sharding
from dunning.llm.language_id import fit_languages, identify
from dunning.llm.licenses import scan_licenses
from dunning.llm.line_dedup import drop_repeated_lines
from dunning.llm.nearest import nearest_neighbours, usable_vectors
from dunning.llm.packing import PackingPlan
from dunning.llm.pieces import Pieces
from dunning.llm.simhash import _at_values, near_links, one_per_group
from dunning.llm.components import connected_components
from dunning.llm.url_reputation import filter_urls
from dunning.llm.vector_codes import exact_products


def test_links_connect_all_fingerprints_in_reach(spark):
    r = random.Random(3)
    fps = {0}
    for _ in range(40):
        fp = r.getrandbits(64)
        for _ in range(r.randrange(12)):
            fps.add(fp)
            for b in r.sample(range(64), r.randrange(1, 5)):
                fp ^= 1 << b
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in fps]
    for bits in (2, 3):
        roots = connected_components(near_links(spark.createDataFrame(signed, "_fp long"), bits)).collect()
        found = {r.node % 2**64: r.root % 2**64 for r in roots}
        groups = brute.components([(f, f) for f in fps], bits)
        by_root = {}
        for f in fps:
            by_root.setdefault(found.get(f, f), set()).add(groups[f])
        assert all(len(x) == 1 for x in by_root.values()) and len(by_root) == len(set(groups.values()))


def test_components_of_a_long_path(spark):
    path = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in connected_components(path).collect()} == {(i, 0) for i in range(1, 41)}


def test_lines_keep_their_place_in_one_hot_partition_or_many(spark):
    hot = "a line that every single one of the documents has"
    docs = [(i, f"head {i}\n{hot}\n{hot}\ntail {i}") for i in range(400)]
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            kept = {r[0]: r[1] for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).select("_row.doc_id", "_kept").collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert kept == {i: t if i == 399 else f"head {i}\ntail {i}" for i, t in docs}


def test_languages_of_texts_held_out(spark):
    # Invented words from different letters for each language.
    r = random.Random(1)
    letters = {"aa": "abcdeou", "bb": "stirkel", "cc": "éèmnpqü"}
    text = lambda k: " ".join("".join(r.choices(letters[k], k=r.randrange(2, 9))) for _ in range(r.randrange(3, 60)))
    rows = [(k, text(k)) for k in letters for _ in range(60)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x"), ("aa", None), ("bb", "123")], "lang string, text string"))
    tests = [(k, text(k)) for k in letters for _ in range(40)] + [("und", None), ("und", ""), ("und", "12 !"), ("far", "жук ящик цапля")]
    df = spark.createDataFrame(tests, "lang string, text string")
    out = df.select("lang", identify(df, model).alias("f")).select("lang", "f.*").toDF("true", "lang", "score", "accepted").collect()
    assert all(r.true == r.lang and r.accepted for r in out if r.true in letters)
    assert all(r.lang == "und" and r.score == 0 and not r.accepted for r in out if r.true == "und")
    assert [r.accepted for r in out if r.true == "far"] == [False]


def test_neighbours_with_a_common_vector_and_unusable_ones(spark):
    g = np.random.default_rng(5)
    table = {i: g.normal(size=8).round(3).tolist() for i in range(1500)}
    table |= {i: [0.5] * 8 for i in range(1500, 2300)}  # one very common vector
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [1.0] * 3), (None, [1.0] * 8)]
    vectors = usable_vectors(spark.createDataFrame([*table.items(), *odd], "vec_id long, embedding array<double>"))
    out = nearest_neighbours(vectors.where("id % 50 = 0"), vectors).collect()
    expected = brute.neighbours(table, [i for i in table if i % 50 == 0])
    found = {q: [(r.vec_id, r.score) for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] for q in expected}
    assert all(len(found[q]) == 10 for q in expected)
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 10 for q in expected])
    assert recall >= 0.9
    assert found[1500] == expected[1500]


def test_best_scores_win_without_merges():
    # A made-up vocabulary whose segmentations can all be listed.
    r = random.Random(2)
    scores = {p: (i, -r.random() * 9) for i, p in enumerate("".join(x) for n in (1, 2, 3) for x in product("ab", repeat=n))}
    pieces = Pieces(scores, [0] * 256, merges=False)

    def best(text):
        return max([scores[text[:i]][1] + best(text[i:]) for i in range(1, min(3, len(text)) + 1)], default=0.0) if text else 0.0

    for _ in range(200):
        text = "".join(r.choices("ab", k=r.randrange(1, 12)))
        assert abs(sum(scores[text[b:e]][1] for _, b, e in pieces.segments(text)) - best(text)) < 1e-9
    long = "".join(r.choices("ab", k=5000))
    path = list(pieces.segments(long))
    assert "".join(long[b:e] for _, b, e in path) == long


def test_signatures_open_with_a_keyword():
    rules = license_rules.license_rules()
    assert len(rules) >= 200
    assert all(any(k in r.opening for k in license_rules.KEYWORDS) for r in rules)


def test_better_signatures_cover_weaker_ones(spark):
    text = "Licensed under the Apache License, Version 2.0. Also the MIT License."
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().detections
    assert [(d.start, d.label) for d in found if d.kept] == [(0, "apache-2.0"), (10, "mit")]
    assert any(d.label == "apache" and not d.kept for d in found)


def test_a_bad_host_is_blocked_and_its_neighbour_is_not(spark):
    pages = [(i, f"http://{'bad' if i % 2 else 'good'}.site.org/{i}") for i in range(200)] + [(999, "http://new.site.org/")]
    df = spark.createDataFrame(pages, "page_id long, url string")
    out = filter_urls(df, df.where("page_id < 100").selectExpr("url", "page_id % 2 = 1 AS bad"), []).collect()
    assert {r.host: r.verdict for r in out} == {"bad.site.org": "block", "good.site.org": "allow", "new.site.org": "allow"}


def test_a_host_without_labels_is_judged_by_the_nearest_level_with_some(spark):
    labelled = [(f"http://h{h}.{site}/{i}", site.startswith("bad") and i > 0) for site in ("bad.com", "good.com", "bad.net", "fine.org") for h in range(4) for i in range(20)]
    outcomes = spark.createDataFrame(labelled, "url string, bad boolean")
    expected = {"new.bad.com": "block", "bad.com": "block", "new.good.com": "allow", "other.net": "block", "other.org": "allow", "": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(expected)], "page_id long, url string")
    out = filter_urls(pages, outcomes, []).collect()
    assert {r.host: r.verdict for r in out} == expected
    assert {r.host for r in out if r.bad_share is None} == {""}
    unlabelled = filter_urls(pages, outcomes.limit(0), []).collect()
    assert {(r.verdict, r.bad_share) for r in unlabelled} == {("allow", None)}


def test_one_more_shard_moves_rows_only_into_itself():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert ((before == after) | (after == 8)).all()
    assert abs((after == 8).mean() - 1 / 9) < 0.01
    assert np.bincount(before, minlength=8).min() > 2200


def test_most_pieces_are_packed_uncut():
    lengths = np.random.default_rng(1).integers(1, 256, 40_000)
    histogram = np.bincount(np.append(lengths, [256] * 9 + [1] * 5_000), minlength=257)
    plan = PackingPlan(histogram, 256)
    length = np.repeat(np.arange(257), histogram)
    rank = np.arange(len(length)) - np.searchsorted(length, length)
    piece, begin, size, sequence, offset = plan.places(length, rank)
    assert (np.bincount(piece, size) == length).all()
    filled = np.bincount(sequence, size).astype(int)
    assert (filled[filled < 256] & (filled[filled < 256] - 1) == 0).all() and (filled < 256).sum() <= 8
    order = np.lexsort((offset, sequence))
    start = np.cumsum(size[order]) - size[order]
    assert (offset[order] == start - (np.cumsum(filled) - filled)[sequence[order]]).all()
    assert (size == length[piece]).mean() > 0.95


def test_products_of_large_numbers_are_exact():
    r = random.Random(8)
    for bits in (3, 20, 27, 29):
        a, b = ([[r.randrange(-(1 << bits), 1 << bits) for _ in range(16)] for _ in range(n)] for n in (5, 7))
        assert exact_products(np.array(a), np.array(b)).tolist() == [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]


def test_values_around_few_fingerprints_are_not_broadcast(spark):
    fps = spark.range(20_000).select(F.col("id").alias("_fp")).distinct()  # made up for the test
    near = fps.select("_fp", F.explode(F.sequence(F.lit(0), F.lit(49))).alias("value"))
    found = _at_values(near, spark.range(60).select(F.col("id").cast("int").alias("value")).distinct(), ["value"])
    assert found.count() == 20_000
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_are_joined_without_the_driver(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up for the test "), F.col("id") % 300).alias("text"))
    found = one_per_group(docs)
    assert 1 <= len(found.collect()) <= 300
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
