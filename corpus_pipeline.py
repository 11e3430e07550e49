"""Prepare a corpus for training: from raw documents to packed windows of tokens.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of the other tables, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` applies
them one after the other, each result written as Parquet and read again, so that
a stage starts from files and not from all work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.decontamination import benchmark_passages
from rosterkit.llm.near_duplicates import near_duplicates
from rosterkit.llm.packing import pack
from rosterkit.llm.quality import score_quality
from rosterkit.llm.queries import held_out
from rosterkit.llm.secrets import find_secrets, redact, samples_from, train
from rosterkit.session import materialize

#: Documents less likely than this to be of good quality are dropped.
LEAST_QUALITY = 0.5
#: A benchmark item shorter than this is no evidence of a leak by itself.
LEAKED_WORDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not listed. The list is written first: Spark
    then knows its size and sends a short one to the documents."""
    return docs.join(materialize(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark question or answer."""
    found = benchmark_passages(docs, _table(spark, folder, "benchmark"))
    return _without(docs, found.where(F.exists("hits", lambda x: x["after"] - x["first"] >= LEAKED_WORDS)))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    found = materialize(find_secrets(docs, train(samples_from(docs))))
    clean = redact(docs, found)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens into training windows with an even mix of sources."""
    return pack(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = _table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
