"""Every job against a plain version on small made-up tables with odd rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import brute
import numpy as np
import pytest
from dunning.llm import jobs
from dunning.llm.packing import pack_documents
from dunning.llm.warc import read_records, write_archives


def rows_of(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_license_names(spark, folder, docs):
    out = jobs.license_notices(spark, folder)
    assert rows_of(out, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == Counter(
        (i, *brute.license_places(t, jobs.FAMILIES)) for i, t in docs
    )
    labels = {r.labels for r in out.where("n_base > 0").collect()}
    assert "apache,apache-2.0,gpl,mit" in labels
    assert out.where("score < 0 OR score > 1").count() == 0


def test_repeated_lines(spark, folder, docs):
    out = jobs.repeated_lines(spark, folder)
    assert rows_of(out, "doc_id", "n_lines", "n_dropped", "kept_sha256") == Counter(brute.repeated_lines(docs))
    assert out.where("n_dropped > 0").count() == 7


def test_simhash_groups(spark, folder, docs):
    prints = [(i, brute.simhash(t)) for i, t in docs]
    groups = brute.components(prints)
    assert rows_of(jobs.near_duplicate_documents(spark, folder), "doc_id", "fingerprint", "component_id") == Counter((i, f"{f:016x}", groups[f]) for i, f in prints)


def test_url_rules(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    out = jobs.url_verdicts(spark, folder)
    assert rows_of(out, "page_id", "host", "path", "rule") == Counter((p.page_id, *brute.url_rule(p.url, jobs.URL_RULES)[:3]) for p in pages)
    assert {(r.rule, r.verdict) for r in out.where("rule IS NOT NULL").collect()} <= {(r, v) for v, r in jobs.URL_RULES}


def test_benchmark_leaks(spark, folder, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = Counter(brute.leaks(docs, items))
    assert rows_of(jobs.benchmark_leaks(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert sum(n for row, n in expected.items() if row[-1]) == 2


def test_archives_round_trip(spark, folder):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    out = jobs.archived_pages(spark, folder)
    assert rows_of(out, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == Counter(brute.captures(pages))


def test_archives_keep_urls_with_the_mark_of_a_record(spark, folder, tmp_path):
    pages = spark.read.parquet(f"{folder}/pages.parquet").where("url LIKE '%WARC/1.%'")
    write_archives(pages, f"{tmp_path}/warc", captured="2025-06-30T00:00:00Z")
    found = read_records(spark, f"{tmp_path}/warc")
    assert rows_of(found, "page_id", "url") == rows_of(pages, "page_id", "url") != Counter()


def test_shards(spark, folder, docs):
    out = jobs.sharded_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((i, len((t or "").encode()) + 1, brute.crc(t)) for i, t in docs)
    for shard in range(8):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in out)


def test_pieces_equal_the_tokenizer_library(spark, folder, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_model(spark))
    out = jobs.document_pieces(spark, folder).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in out) == Counter((i, tuple(library.encode(t or ""))) for i, t in docs)
    assert all(r.round_trip for r in out)


def test_packed_documents_give_all_ids_back(spark, folder, docs):
    from tokenizers import Tokenizer

    # The same vocabulary, read by another library.
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(table, jobs.byte_ranks()).collect()
    checksums = [(r.doc_id, r.start, r.ids_crc32, r.sequence_id, r.offset) for r in jobs.packed_documents(spark, folder).collect()]
    assert Counter(checksums) == Counter((r.doc_id, r.start, zlib.crc32(r.ids), r.sequence_id, r.offset) for r in pieces)

    sequences = defaultdict(list)
    for r in pieces:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        sizes.append(sum(n for _, n in own))
    short = [n for n in sizes if n < 1024]
    assert max(sizes) == 1024 and all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)

    # Rows that share an id are told apart by their ids' number and checksum.
    expected = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in docs)
    found = defaultdict(dict)
    for r in pieces:
        found[r.doc_id, r.doc_tokens].setdefault(r.start, []).append(r.ids)
    for (i, ids), n in expected.items():
        own = found[i, len(ids) // 4]
        assert sum(len(x) for parts in own.values() for x in parts) == len(ids) * sum(m for (j, other), m in expected.items() if j == i and len(other) == len(ids))
        if n == 1 and len([0 for j, other in expected if j == i and len(other) == len(ids)]) == 1:
            assert b"".join(own[start][0] for start in sorted(own)) == ids


def test_codes_equal_those_of_whole_number_arithmetic(spark, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected, books = brute.compressed(rows)
    out = jobs.coded_embeddings(spark, folder)
    assert rows_of(out, "vec_id", "code", "error", "label_error") == Counter(expected)
    digest = brute.sha(",".join(str(x) for book in books for entry in book for x in entry))
    assert {r.codebooks_sha256 for r in out.collect()} == {digest}


def test_usual_spellings(spark):
    r = random.Random(6)
    words = ["abcabcabc", "colección", "straßenbahn", "aaaaaaab", "ÀÉÎõüçabc"]
    text = []
    for w in words:
        text += [w] * 400
        for _ in range(12):
            i = r.randrange(len(w))
            near = r.choice([w[:i] + w[i + 1 :], w[:i] + r.choice("abé") + w[i:], w[:i] + r.choice("abé") + w[i + 1 :]])
            text += [near] * r.choice([1, 2, 3, 30]) + [near[: i // 2] + near[i // 2 + 1 :]] * 2
    r.shuffle(text)
    text = [w.upper() if w.isascii() and r.random() < 0.1 else w for w in text]
    docs = [(i, r.choice([" ", "\n", "1", "×x, "]).join(text[i::50])) for i in range(50)] + [(None, None), (51, ""), (51, "short words only")]
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for _, t in docs for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = brute.spellings({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    out = jobs.usual_spellings(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows_of(out, "word", "form", "root", "n", "n_near", "form_n") == Counter(expected)
    assert sum(form is not None for _, form, *_ in expected) > 20 and any(form != root for _, form, root, *_ in expected if form)


def test_neighbours_of_the_job_equal_those_of_all_pairs(spark, folder):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: v for i, v in table.items() if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    expected = brute.neighbours(usable, [i for i in usable if i % 100 == 0])
    found = defaultdict(list)
    for r in sorted(jobs.similar_embeddings(spark, folder).collect(), key=lambda r: r.rank):
        found[r.query_id].append((r.vec_id, r.score))
    assert found.keys() == expected.keys() and all(len(x) == 10 for x in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]) >= 0.9


@pytest.mark.parametrize("job", [jobs.packed_documents, jobs.coded_embeddings, jobs.license_notices, jobs.repeated_lines, jobs.near_duplicate_documents, jobs.url_verdicts, jobs.benchmark_leaks,
                                 jobs.archived_pages, jobs.document_pieces, jobs.similar_embeddings, jobs.sharded_documents, jobs.document_languages])
def test_empty_tables_give_no_rows_of(spark, empty, job):
    assert job(spark, empty).count() == 0
