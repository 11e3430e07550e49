"""Landing the flat extract as typed staging rows.

The extract carries its dates as text, often wrapped in tabs or spaces and now
and then malformed. Staging parses the three dates and keeps every other value
exactly as delivered; a row whose date text does not parse goes to a
quarantine with the first failing column as its reason. Both outputs are pure
row-wise projections of the input, so they scale with the scan and never
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.functions.dates import parse_padded_date
from rosterkit.spec import EXTRACT_DATE_COLUMNS, EXTRACT_SCHEMA, REJECT_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract with its declared schema (nothing inferred).

    Date parsing is the costliest per-row step of every job, so an extract
    that would keep at most half of the session's cores busy (a small file with
    a single row group) is spread over all of them before anything is parsed;
    other extracts are read as they are. Rows are spread by their number: without
    a column to go by, each task would first sort all its rows.
    """
    df = spark.read.schema(EXTRACT_SCHEMA).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        df = df.withColumn("__row", F.monotonically_increasing_id()).repartition(cores, "__row").drop("__row")
    return df


def reject_reason(date_columns=EXTRACT_DATE_COLUMNS, parsed: str = "__parsed_{}") -> Column:
    """``bad_<column>`` for the first date column whose text does not parse, else NULL.

    Reads the parsed dates from the ``__parsed_<column>`` columns that
    :func:`with_parsed_dates` adds, so each text is parsed once per row.
    """
    reason = F.lit(None).cast("string")
    for c in reversed(date_columns):
        bad = F.col(c).isNotNull() & F.col(parsed.format(c)).isNull()
        reason = F.when(bad, F.lit(f"bad_{c}")).otherwise(reason)
    return reason


def with_parsed_dates(extract: DataFrame) -> DataFrame:
    """Add ``__parsed_<column>`` dates and the row's ``__reason``."""
    parsed = extract.select("*", *[parse_padded_date(c).alias(f"__parsed_{c}") for c in EXTRACT_DATE_COLUMNS])
    return parsed.withColumn("__reason", reject_reason())


def stage_rows(extract: DataFrame) -> DataFrame:
    """Accepted rows with the dates typed; every other column unchanged."""
    tagged = with_parsed_dates(extract).where(F.col("__reason").isNull())
    return tagged.select(
        *[F.col(f"__parsed_{c}").alias(c) if c in EXTRACT_DATE_COLUMNS else F.col(c) for c in STAGED_COLUMNS]
    )


def rejected_rows(extract: DataFrame) -> DataFrame:
    """Refused rows with their original date text and the reason."""
    tagged = with_parsed_dates(extract).where(F.col("__reason").isNotNull())
    return tagged.withColumnRenamed("__reason", "reason").select(*REJECT_COLUMNS)


def split_extract(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged, rejected): every input row lands in exactly one of them."""
    return stage_rows(extract), rejected_rows(extract)


def load_staging(spark: SparkSession, extract_path: str) -> DataFrame:
    """Read the extract and return its staged rows."""
    return stage_rows(read_extract(spark, extract_path))


def tag_rows(extract: DataFrame) -> DataFrame:
    """Every extract row with typed dates, its reject reason and an ``outcome``.

    Rejected rows also keep their original date text (``*_text`` columns) for
    the quarantine; staged rows carry NULL there.
    """
    tagged = with_parsed_dates(extract)
    bad = F.col("__reason").isNotNull()
    return tagged.select(
        *[F.col(f"__parsed_{c}").alias(c) if c in EXTRACT_DATE_COLUMNS else F.col(c) for c in STAGED_COLUMNS],
        *[F.when(bad, F.col(c)).alias(f"{c}_text") for c in EXTRACT_DATE_COLUMNS],
        F.col("__reason").alias("reason"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("staged")).alias("outcome"),
    )


def write_staging(extract: DataFrame, path: str) -> None:
    """Write staged and quarantined rows in one pass over the extract.

    Both lie in the same files with their ``outcome`` as a column: a folder for
    each outcome would have every task sort its rows first. ``path`` must not exist yet.
    """
    tag_rows(extract).write.parquet(path)


TAGGED_SCHEMA = T.StructType(
    list(STAGED_SCHEMA.fields)
    + [T.StructField(f"{c}_text", T.StringType()) for c in EXTRACT_DATE_COLUMNS]
    + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged rows of a table written by :func:`write_staging`."""
    return spark.read.schema(TAGGED_SCHEMA).parquet(path).where(F.col("outcome") == "staged").select(*STAGED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows of a table written by :func:`write_staging`."""
    rows = spark.read.schema(TAGGED_SCHEMA).parquet(path).where(F.col("outcome") == "rejected")
    return rows.select(
        "emp_id",
        *[F.col(f"{c}_text").alias(c) for c in EXTRACT_DATE_COLUMNS],
        "batch_id",
        "extracted_at",
        "reason",
    )
