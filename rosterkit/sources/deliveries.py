"""Appending monthly deliveries of the extract to staging, exactly once each.

Deliveries are written into an attempt folder and then recorded in a ledger one
by one. Readers see only the deliveries recorded for an attempt, so a stop
between the write and a ledger entry leaves rows that nobody sees, and the
restart writes that delivery again under a new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.sources import ledger
from rosterkit.sources.extract import TAGGED_SCHEMA, tag_rows
from rosterkit.spec import REJECT_COLUMNS, STAGED_COLUMNS

_LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())]
)


def appended_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, path) of every delivery already appended."""
    return ledger.entries(spark, f"{root}/_ledger", _LEDGER_SCHEMA)


def append_deliveries(extract: DataFrame, root: str) -> list[int]:
    """Append every delivery not yet in the ledger, in ascending batch_id.

    The pending deliveries are parsed in one pass over the extract, unsorted and
    in one folder, and then appended one at a time: a delivery is in staging as
    soon as its ledger entry is written. After a stop the earlier ones stay
    readable, and the rerun starts with the first that has no entry, under a new
    attempt. The delivery list is one row per batch id.
    """
    spark = extract.sparkSession
    done = {r[0] for r in appended_deliveries(spark, root).select("batch_id").collect()}
    pending_rows = extract.where(~F.col("batch_id").isin(sorted(done))) if done else extract
    pending = sorted(r[0] for r in pending_rows.select("batch_id").distinct().collect())
    if not pending:
        return []
    attempt = f"{root}/deliveries/attempt-{uuid.uuid4().hex[:12]}"
    tag_rows(pending_rows).withColumn("attempt", F.lit(attempt)).write.parquet(attempt)
    for batch in pending:
        ledger.record(spark, f"{root}/_ledger", [(batch, attempt)], _LEDGER_SCHEMA)
    return pending


def _recorded(spark: SparkSession, root: str) -> DataFrame | None:
    appended = appended_deliveries(spark, root).groupBy("path").agg(F.collect_list("batch_id").alias("batches")).collect()
    if not appended:
        return None
    schema = T.StructType([*TAGGED_SCHEMA, T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*(r["path"] for r in appended))
    # Folders from before attempts were named in the rows hold one recorded delivery each.
    recorded = F.col("attempt").isNull()
    for r in appended:
        recorded |= (F.col("attempt") == r["path"]) & F.col("batch_id").isin(r["batches"])
    return rows.where(recorded).select(*TAGGED_SCHEMA.names)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of every recorded delivery."""
    rows = _recorded(spark, root)
    if rows is None:
        return spark.createDataFrame([], TAGGED_SCHEMA).select(*STAGED_COLUMNS)
    return rows.where(F.col("outcome") == "staged").select(*STAGED_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of every recorded delivery, with their reasons."""
    rows = _recorded(spark, root)
    if rows is None:
        rows = spark.createDataFrame([], TAGGED_SCHEMA)
    rows = rows.where(F.col("outcome") == "rejected")
    return rows.select(
        "emp_id", *[F.col(f"{c}_text").alias(c) for c in ("hire_dt", "start_dt", "end_dt")],
        "batch_id", "extracted_at", "reason",
    ).select(*REJECT_COLUMNS)
