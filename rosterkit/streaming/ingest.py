"""Streaming ingest of the extract into staging with a quarantine.

Every row is parsed and tagged exactly as the batch staging load does, and
written by the Parquet file sink, whose metadata log commits each
micro-batch once: a restart from the checkpoint neither loses nor repeats
rows, and readers of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.sources.extract import TAGGED_SCHEMA, tag_rows
from rosterkit.spec import EXTRACT_SCHEMA, REJECT_COLUMNS, STAGED_COLUMNS
from rosterkit.streaming.common import read_table_stream, run_available


def ingest_extract(spark: SparkSession, data_dir: str, out_root: str, files_per_trigger: int | None = None) -> None:
    """Run (or resume) the ingest until the available input is consumed."""
    rows = tag_rows(read_table_stream(spark, data_dir, "hr_extract", EXTRACT_SCHEMA, files_per_trigger))
    writer = rows.writeStream.format("parquet").partitionBy("outcome").outputMode("append")
    run_available(writer.option("path", f"{out_root}/rows"), f"{out_root}/_checkpoint")


def ingested_staging(spark: SparkSession, out_root: str) -> DataFrame:
    rows = spark.read.schema(TAGGED_SCHEMA).parquet(f"{out_root}/rows")
    return rows.where(F.col("outcome") == "staged").select(*STAGED_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    rows = spark.read.schema(TAGGED_SCHEMA).parquet(f"{out_root}/rows").where(F.col("outcome") == "rejected")
    return rows.select(
        "emp_id", *[F.col(f"{c}_text").alias(c) for c in ("hire_dt", "start_dt", "end_dt")],
        "batch_id", "extracted_at", "reason",
    ).select(*REJECT_COLUMNS)
