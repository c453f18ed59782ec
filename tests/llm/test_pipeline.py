"""The corpus pipeline on the smallest tables."""

import brute
import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, small).collect(), docs.schema)
        assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert not any(leak[-1] for leak in brute.leaks(rows, items))
    prints = [brute.simhash(t) for _, t in rows]
    assert len(set(brute.components(list(zip(range(len(rows)), prints))).values())) == len(rows)
    assert not any(dropped for _, _, dropped, _ in brute.repeated_lines(rows))
    out = corpus_pipeline.run(spark, small)
    assert sorted(r.doc_id for r in out.collect()) == sorted(i for i, _ in rows)


def test_different_texts_under_one_id_or_none_are_all_kept(spark):
    # Texts made up for this test.
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (0, text("c")), (7, text("d")), (7, text("e")), (8, text("e")), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == ["", *map(text, "abcde")]
    assert {r.doc_id for r in kept if r.text == text("e")} == {7}
