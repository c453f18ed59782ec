"""Prepares a corpus for training: one stage after another, each written and read again.

Every stage takes the session, the documents that the stage before it kept,
and the folder of the other tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.lineage import checkpoint_dir
from dunning.llm.decontamination import benchmark_hits
from dunning.llm.jobs import encoded, language_model
from dunning.llm.language_id import identify
from dunning.llm.line_dedup import drop_repeated_lines
from dunning.llm.rows import KEY, packed
from dunning.llm.simhash import one_per_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with; the rest goes."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), identify(docs, language_model(docs)).alias("_found"))
    return rows.where("_found.accepted").select("_row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that five or more share; ``n_chars`` follows the text."""
    kept = F.col("_row").withField("text", F.col("_kept"))
    if "n_chars" in docs.columns:
        kept = kept.withField("n_chars", F.length("_kept").cast(docs.schema["n_chars"].dataType))
    return drop_repeated_lines(docs).select(kept.alias("_row")).select("_row.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("_items IS NOT NULL").select(*KEY)
    return packed(docs).join(hits, KEY, "left_anti").select("_row.*")


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encoded(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_copies", keep_one_near_copy),
    ("benchmarks", drop_contaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; stages are kept in a new folder beside the checkpoints."""
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
