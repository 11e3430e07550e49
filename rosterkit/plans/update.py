"""One update of the model: deliveries, then position events, then title edits.

Each of the three writes works on the tables that the one before left. Rows, events
and requests that would break a rule are refused and written with their reason. What
is left is checked against every declared rule, and only then the six tables are
published together, so readers always find the last complete ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators import positions as P
from rosterkit.plans.access import register_views
from rosterkit.plans.incremental import empty_state, employee_table, history_table, merge_pending
from rosterkit.plans.load import quarantine_rule, violation_report
from rosterkit.plans.model import Model
from rosterkit.plans.titles import replay_title_requests
from rosterkit.session import materialize
from rosterkit.sources import ledger
from rosterkit.sources.tables import new_version, publish_tables
from rosterkit.spec import JOB_TITLE, MODEL_TABLES, SALARY_LIMIT

REPORT_SCHEMA = (
    "write_no int, write_name string, applied bigint, refused bigint, history_rows bigint, open_positions bigint, job_titles bigint"
)


class RuleBroken(ValueError):
    """A write would have left rows that break a declared rule."""


def publish_checked(m: Model, root: str) -> str:
    """Publish the six tables if no row of them breaks a declared rule."""
    broken = {r["table_name"]: r["violations"] for r in violation_report(m).collect() if r["violations"]}
    if broken:
        raise RuleBroken(f"rows that break a rule: {broken}")
    return publish_tables(m.tables(), root, new_version())


def _merge(clean: DataFrame, refused: str) -> tuple[Model, int, int]:
    """Merge the staged rows that keep the row rules."""
    tagged = materialize(clean.withColumn("rule", quarantine_rule()))
    tagged.where("rule IS NOT NULL").write.parquet(refused)
    state = merge_pending(empty_state(clean.sparkSession), tagged.where("rule IS NULL").drop("rule"))
    state = replace(state, **{name: materialize(table) for name, table in state.lookups().items()})
    m = Model(
        **state.lookups(),
        employee=lambda: materialize(employee_table(state)), employee_job_history=lambda: materialize(history_table(state)),
    )
    n = tagged.agg(F.count_if(F.col("rule").isNull()).alias("applied"), F.count("rule").alias("refused")).first()
    return m, n["applied"], n["refused"]


def _move(m: Model, events: DataFrame, refused: str) -> tuple[Model, int, int]:
    """Apply the position events that can be applied and whose salary fits."""
    too_much = (F.col("event_type") == "CHANGE") & (F.abs(F.col("salary").cast("long")) >= SALARY_LIMIT)
    reason = F.coalesce("reject_reason", F.when(too_much, F.lit("salary_overflow")))
    checked = materialize(P.with_event_checks(events, m.employee, m.job_title).withColumn("reject_reason", reason))
    P.event_rejects(checked).write.parquet(refused)
    moved = materialize(P.apply_events(m.employee_job_history, P.valid_events(checked)))
    n = checked.agg(F.count_if(F.col("reject_reason").isNull()).alias("applied"), F.count("reject_reason").alias("refused")).first()
    return Model(**m.tables() | {"employee_job_history": moved}), n["applied"], n["refused"]


def _retitle(m: Model, requests: DataFrame, refused: str) -> tuple[Model, int, int]:
    """Replay the title requests. A new name that is too long is refused like one
    that is missing."""

    def fitting(column: str, op: str) -> F.Column:
        return F.when((F.col("op") != op) | (F.length(column) <= JOB_TITLE.lengths["title_nm"]), F.col(column)).alias(column)

    fit = requests.select("request_id", "op", fitting("title_nm", "INSERT"), fitting("new_title_nm", "UPDATE"))
    titles, outcomes = replay_title_requests(m.job_title, m.employee_job_history, fit)
    outcomes = materialize(outcomes)
    outcomes.where("outcome = 'refused'").write.parquet(refused)
    n = outcomes.agg(F.count_if(F.col("outcome") == "applied").alias("applied"), F.count_if(F.col("outcome") == "refused").alias("refused")).first()
    return Model(**m.tables() | {"job_title": materialize(titles)}), n["applied"], n["refused"]


def _published(spark: SparkSession, root: str, version: str) -> Model:
    return Model(**{t.name: spark.read.schema(t.schema).parquet(f"{root}/{version}/{t.name}") for t in MODEL_TABLES})


def update_model(clean: DataFrame, events: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Run one update under ``root``, a folder of its own, and name the three model
    views over its tables.

    Returns a row for each write: how many staged rows, events or requests it applied
    and refused, and the size of the tables after it. Every finished write is recorded.
    A rerun goes on after the last one, and changes nothing once all are done.
    """
    spark = clean.sparkSession
    writes: list[tuple[str, Callable[[Model | None, str], tuple[Model, int, int]]]] = [
        ("deliveries", lambda m, refused: _merge(clean, refused)),
        ("positions", lambda m, refused: _move(m, events, refused)),
        ("titles", lambda m, refused: _retitle(m, requests, refused)),
    ]
    schema = spark.createDataFrame([], f"{REPORT_SCHEMA}, version string").schema
    done = sorted(ledger.entries(spark, f"{root}/_writes", schema).collect())
    m = _published(spark, root, done[-1]["version"]) if done else None
    for number, (name, write) in list(enumerate(writes, 1))[len(done) :]:
        m, applied, refused = write(m, f"{root}/refused/{name}-{new_version()}")
        version = publish_checked(m, root)
        m = _published(spark, root, version)
        rows = m.employee_job_history.agg(F.count("*").alias("all"), F.count_if(F.col("end_dt").isNull()).alias("open")).first()
        ledger.record(spark, f"{root}/_writes", [(number, name, applied, refused, rows["all"], rows["open"], m.job_title.count(), version)], schema)
    register_views(m)
    return ledger.entries(spark, f"{root}/_writes", schema).drop("version").orderBy("write_no")
