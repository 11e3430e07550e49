"""The corpus jobs over a folder of tables: each applies one operator, with its
production parameters, to the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.decontamination import contamination
from rosterkit.llm.near_duplicates import near_duplicates
from rosterkit.llm.packing import pack
from rosterkit.llm.page_text import main_text
from rosterkit.llm.personal_data import personal_data_report
from rosterkit.llm.phrases import mine_phrases
from rosterkit.llm.quality import score_quality
from rosterkit.llm.repeated_passages import repeated_passage_report
from rosterkit.llm.repeated_sentences import remove_repeated_sentences
from rosterkit.llm.secrets import secret_report
from rosterkit.llm.url_filter import SITE_RULES, judge_urls
from rosterkit.llm.vector_search import search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote benchmark questions or answers, and how much."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training windows of 2048, sources evenly mixed."""
    return pack(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return repeated_passage_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the site rules allow."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    urls = _table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url")
    return judge_urls(urls, rules).withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document shows credentials."""
    return secret_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each crawled page."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: F.Column) -> F.Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of each document, learned from the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learned = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without runs of sentences that an earlier one has."""
    return remove_repeated_sentences(_table(spark, folder, "documents"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most closely bound phrases of each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document shows personal data."""
    return personal_data_report(_table(spark, folder, "documents"))
