"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder every job uses to cut lineage and to publish snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should also carry: adaptive execution re-plans
# joins at runtime (size-checked broadcast, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "rosterkit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured like the cluster one, sized for one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Read from the running session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A session that names none uses its warehouse folder,
    which a cluster shares too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rosterkit/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet files that take little room on disk and in transfer."""
    df.write.option("compression", "zstd").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared
    checkpoint folder, and return the table read back.

    This cuts the lineage like a checkpoint but computes the plan a single
    time (an eager RDD checkpoint runs it twice), stores it column-wise, and
    gives the planner real file sizes. Later actions and retried tasks read
    the files, so values that depend on partition layout stay fixed.
    """
    spark = df.sparkSession
    path = work_path(spark, "table")
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
