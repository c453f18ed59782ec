"""Ready-made jobs of this package over a folder of Parquet tables.

Each job applies one operator with its production settings to a whole table
and returns one row per document, page or neighbour: ids, counts and digests
by which results can be followed without moving texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.joins import null_safe_join
from dunning.functions.lineage import checkpoint_dir, cut_lineage
from dunning.llm.decontamination import benchmark_hits, words_hit
from dunning.llm.language_id import LanguageModel, fit_languages, identify
from dunning.llm.licenses import scan_licenses
from dunning.llm.line_dedup import drop_repeated_lines
from dunning.llm.nearest import nearest_neighbours, usable_vectors
from dunning.llm.packing import pack_documents
from dunning.llm.pieces import encode_and_verify
from dunning.llm.rows import own_id
from dunning.llm.sharding import assign_shards
from dunning.llm.simhash import near_duplicates
from dunning.llm.spelling import count_words, spelling_forms
from dunning.llm.url_reputation import filter_urls
from dunning.llm.vector_codes import compress_vectors
from dunning.llm.warc import capture_index, read_records, reassemble, write_archives

#: Phrases that name a license family wherever they stand.
FAMILIES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: URL rules agreed with the crawl team: verdict, host and path.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The SentencePiece model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: where family names stand, and all labels found.

    ``score`` is 0.4, 0.6, 0.8 or 1 by the best priority among the detections kept, 0 without any.
    """
    scanned = scan_licenses(_table(spark, folder, "documents"))
    names = F.create_map(*[F.lit(x) for pair in FAMILIES.items() for x in pair])

    def labels(c: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(c)), ",")

    # The bare name of a family is a signature of its own, found wherever the phrase stands.
    family = F.filter("detections", lambda d: (d["priority"] == 1) & d["opening"].isin(*FAMILIES))
    kept = F.filter("detections", lambda d: d["kept"])
    rows = scanned.select("doc_id", "n_words", family.alias("family"), kept.alias("kept"))
    base = F.transform("family", lambda d: F.element_at(names, d["opening"]))
    best = F.array_max(F.transform("kept", lambda d: d["priority"]))
    return rows.select(
        "doc_id", "n_words", F.size("family").cast("bigint").alias("n_base"),
        F.array_min("family.start").alias("first_word"), F.array_max("family.start").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.concat(base, F.col("kept.label"))).alias("labels"),
        F.coalesce((best + 1) / F.lit(5.0), F.lit(0.0)).alias("score"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after lines that five or more of them share are left to one: line counts and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("_row.text", F.lit(""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return drop_repeated_lines(docs).select(
        "_row.doc_id", lines.cast("bigint").alias("n_lines"), F.col("_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("_kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select(
        own_id().alias("doc_id"), F.lpad(F.lower(F.hex("_fp")), 16, "0").alias("fingerprint"), F.col("_group").alias("component_id")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and by its host's record.

    A page's outcome is the label under its id; toxic or low-quality pages are bad.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return filter_urls(pages, pages.join(labels, "page_id").select("url", "bad"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document also stand in benchmark items, ten or more in a row, and a digest of those items."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.coalesce("_items", F.array().cast("array<string>"))
    hit = words_hit().cast("bigint")
    return found.select(
        own_id().alias("doc_id"), F.col("_words").alias("n_words"), hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder beside the checkpoints, and list what reading them back gives."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(_table(spark, folder, "pages"), path, captured="2025-06-30T00:00:00Z")
    return capture_index(reassemble(read_records(spark, path)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def language_model(documents: DataFrame) -> LanguageModel:
    """The language model that the jobs share, learned from the documents that are not held out."""
    return fit_languages(documents.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = _table(spark, folder, "documents")
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(docs, language_model(docs)).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text again."""
    return encoded(spark, _table(spark, folder, "documents").select("doc_id", "text"))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``round_trip`` of the documents."""
    rows = docs.select("doc_id", encode_and_verify(docs["text"], tokenizer_model(spark)).alias("found"))
    return rows.select("doc_id", "found.ids", F.size("found.ids").cast("bigint").alias("n_ids"), "found.round_trip")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"))
    return nearest_neighbours(vectors.where("id % 100 = 0"), vectors)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents by their id: shard, place in it, and the shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return assign_shards(rows, "doc_id", 8)


def byte_ranks(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 1024, piece by piece, with a checksum of the ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), byte_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, what that loses, alone and over its label, and a digest of the codebooks."""
    coded, books = compress_vectors(_table(spark, folder, "embeddings"))
    entries = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    rows = cut_lineage(coded.select("_row.vec_id", "_row.label", F.lower(F.hex("_code")).alias("code"), F.col("_error").alias("error")))
    labels = rows.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(entries.encode()).hexdigest())
    return null_safe_join(rows, labels, ["label"]).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def usual_spellings(docs: DataFrame) -> DataFrame:
    """The usual form of every word of seven characters or more that the texts hold at least twice."""
    return spelling_forms(count_words(docs))
