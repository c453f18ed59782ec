import os
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """Small tables made up for these tests, with NULLs, empty and repeated rows, and columns whose names clash."""
    path = str(tmp_path_factory.mktemp("tables"))
    line = "this notice stands below very many of the made-up documents"
    passage = "one two three four five six seven eight nine ten eleven twelve"
    texts = [None, "", " \n\t", "Ünïcode İstanbul K 東京 " * 30, "a", "a", f"alpha beta gamma {passage.upper()}, delta", f"{line}\nsolo line of this document"]
    texts += [f"{line.upper()} \nbody number {i} with words of its own {i * 7}" for i in range(7)]
    texts += ["Released under the MIT License. See the Apache License, Version 2.0 and the GNU General-Public\nLicense!", "cc by cc by-nc 4.0 cc-by", "mit license " * 300]
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    texts += [long, long, long.replace("w5 ", "w6 ", 1), "short text"]
    docs = [(i, t, "en", "src", i) for i, t in enumerate(texts)] + [(3, "another text under a repeated id", "en", "src", 0), (5, "a", "en", "src", 5), (None, "text without an id", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # Names that the operators use themselves.
    extra = "'x' AS _id", "1 AS _keep", "2 AS _fp", "3 AS shard", "'y' AS plain"
    spark.createDataFrame(docs, schema).selectExpr("*", *extra).repartition(4).write.parquet(f"{path}/documents.parquet")
    items = [(1, passage), (2, None), (3, ""), (4, "short text"), (5, passage.replace("one", "zero")), (5, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    big = "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 50_000
    pages = [(1, "http://a.example.com/en/x?q=1", big), (2, "HTTPS://B.Example.COM", big), (3, None, None), (4, "no scheme", "<p>small"), (5, "x://example.net/fr/#a/b", "<p>small"),
             (6, "http://www.example.com/en/", "x" * 100), (0, "http://x.net/es/\r\nbad", "x" * 100), (6, "http://www.example.com/en/", "x" * 100), (7, "http://example.com/en", ""),
             (8, "http://example.org/WARC/1.WARC/1.1?q=WARC/1.", "<p>the mark of a record in the url")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(1, 0, 1), (2, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    # Ten clusters of vectors, one of them most of the rows, and rows that hold no usable vector.
    g = np.random.default_rng(4)
    centres = g.normal(size=(10, 8))
    vectors = [(i, (centres[0 if i % 3 else i % 10] + g.normal(size=8) / 50).astype(np.float32).tolist(), i % 7 or None) for i in range(1300)]
    vectors += [(2000 + i, vectors[1][1], 1) for i in range(30)]
    vectors += [(3000, None, 1), (3001, [None] + [1.0] * 7, 1), (3002, [float("nan")] * 8, None), (3003, [float("-inf")] + [0.0] * 7, 2), (3100, [0.0] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="session")
def docs(spark, folder):
    """(doc_id, text) of every document."""
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def empty(spark, folder, tmp_path_factory):
    """The same tables without rows."""
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path
