"""Headcount per department maintained while the extract streams in.

The state store keeps, per employee, the best row seen so far under the
employee table's latest-row rule (a streaming ``min`` over a struct whose
order encodes that rule). Each micro-batch's changed employees are logged
once per epoch; since an employee's best row only ever improves, the current
one is the minimum over the log, so a late row that changes a person's
latest department moves them between departments. Counts are published
after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.plans.clean import clean_expressions
from rosterkit.plans.model import latest_rank_fields
from rosterkit.sources.extract import stage_rows
from rosterkit.spec import EXTRACT_SCHEMA
from rosterkit.streaming.common import read_epochs, read_table_stream, run_available, write_epoch_once


def _best_rows(stream: DataFrame) -> DataFrame:
    clean = stage_rows(stream).select(*[e.alias(n) for n, e in clean_expressions().items()])
    eligible = clean.where(
        F.col("emp_id").isNotNull() & F.col("department_nm").isNotNull() & F.col("location").isNotNull()
    )
    rank = [F.col(f) if isinstance(f, str) else f for f in latest_rank_fields()]
    packed = F.struct(*[f.alias(f"r{i}") for i, f in enumerate(rank)], F.col("department_nm"))
    return eligible.groupBy("emp_id").agg(F.min(packed).alias("best"))


def headcount_from_log(log: DataFrame) -> DataFrame:
    """Employees per department from the logged best rows."""
    current = log.groupBy("emp_id").agg(F.min("best").alias("best"))
    return (
        current.groupBy(F.col("best.department_nm").alias("department"))
        .agg(F.count(F.lit(1)).alias("employee_count"))
        .orderBy(F.col("employee_count").desc(), F.col("department").asc())
    )


def stream_headcount(spark: SparkSession, data_dir: str, out_root: str, files_per_trigger: int | None = None) -> None:
    """Run (or resume) the streaming headcount over the available input."""
    log_root = f"{out_root}/best_rows"
    best = _best_rows(read_table_stream(spark, data_dir, "hr_extract", EXTRACT_SCHEMA, files_per_trigger))

    def publish(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch, log_root, epoch)
        counts = headcount_from_log(read_epochs(batch.sparkSession, log_root, batch.schema))
        write_epoch_once(counts, f"{out_root}/headcount", epoch)

    run_available(best.writeStream.outputMode("update").foreachBatch(publish), f"{out_root}/_checkpoint")


def final_headcount(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Headcount after everything available has been read."""
    schema = _best_rows(read_table_stream(spark, data_dir, "hr_extract", EXTRACT_SCHEMA)).schema
    return headcount_from_log(read_epochs(spark, f"{out_root}/best_rows", schema))
