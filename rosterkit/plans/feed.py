"""Jobs over the change feed: validate, quarantine, apply, and remember what
was applied so reruns and restarts change nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterkit.operators import positions as P
from rosterkit.plans.model import MODEL_SQL
from rosterkit.session import materialize
from rosterkit.sources import ledger

_RUN_SCHEMA = T.StructType([T.StructField("run", T.LongType()), T.StructField("path", T.StringType())])


def apply_position_feed(
    history: DataFrame, employee: DataFrame, titles: DataFrame, events: DataFrame, state_root: str,
    kinds: tuple[str, ...] = P.EVENT_TYPES,
) -> DataFrame:
    """Apply the feed to the loaded history, and return the history.

    A run checks the events that no earlier run has seen, adds the valid ones to
    those of all earlier runs and applies them together, in order of effective
    date, to the history as it was loaded at first. So an event that comes late
    gives the same history as one that came in time, however the events are
    spread over runs. The run writes the new history, the accepted and rejected
    events and the ids of all it has seen into a folder of its own, and then
    records that folder. A stop before the record leaves the earlier history
    current and the events unseen; a rerun without new events changes nothing.
    """
    spark = history.sparkSession
    runs = applied_runs(spark, state_root)
    fresh = events
    if runs:
        seen = spark.read.schema("event_id bigint").parquet(*(f"{path}/seen" for path in runs))
        fresh = events.join(seen, "event_id", "left_anti")
        if fresh.isEmpty():
            return spark.read.schema(history.schema).parquet(f"{runs[-1]}/history")
        history = spark.read.schema(history.schema).parquet(f"{runs[0]}/loaded")
    checked = materialize(P.with_event_checks(fresh, employee, titles))
    out = f"{state_root}/runs/{uuid.uuid4().hex}"
    if not runs:
        history.write.parquet(f"{out}/loaded")
        history = spark.read.schema(history.schema).parquet(f"{out}/loaded")
    P.valid_events(checked, kinds).write.parquet(f"{out}/accepted")
    accepted = spark.read.schema(checked.schema).parquet(*(f"{path}/accepted" for path in [*runs, out]))
    P.apply_events(history, accepted).write.parquet(f"{out}/history")
    P.event_rejects(checked).write.parquet(f"{out}/rejects")
    checked.select("event_id").distinct().write.parquet(f"{out}/seen")
    ledger.record(spark, f"{state_root}/_runs", [(len(runs), out)], _RUN_SCHEMA)
    return spark.read.parquet(f"{out}/history")


def applied_runs(spark: SparkSession, state_root: str) -> list[str]:
    """The folders of all recorded runs, oldest first."""
    return [row["path"] for row in sorted(ledger.entries(spark, f"{state_root}/_runs", _RUN_SCHEMA).collect())]


def rejected_events(spark: SparkSession, state_root: str) -> DataFrame:
    """The events that recorded runs have refused, each with the reason."""
    schema = "event_id bigint, emp_id string, reason string"
    runs = applied_runs(spark, state_root)
    return spark.read.schema(schema).parquet(*(f"{path}/rejects" for path in runs)) if runs else spark.createDataFrame([], schema)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CHECKED_SQL = """
, ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY recorded_at) AS rn FROM position_events
  ) WHERE rn = 1
),
checked AS (
  SELECT ev.*, t.title_id,
    CASE WHEN ev.event_type IS NULL OR ev.event_type NOT IN ('CHANGE', 'LEAVE') THEN 'bad_type'
         WHEN ev.effective_dt IS NULL THEN 'no_date'
         WHEN ev.emp_id NOT IN (SELECT emp_id FROM employee) THEN 'unknown_employee'
         WHEN ev.event_type = 'CHANGE' AND t.title_id IS NULL THEN 'unknown_title'
         WHEN ev.event_type = 'CHANGE' AND ev.salary IS NULL THEN 'no_salary' END AS reject_reason
  FROM ev LEFT JOIN job_title t ON t.title_nm = ev.job_title
)
"""

POSITION_EVENT_REJECTS_SQL = MODEL_SQL + _CHECKED_SQL + "SELECT event_id, emp_id, reject_reason AS reason FROM checked WHERE reject_reason IS NOT NULL"


def _apply_sql(kinds: str) -> str:
    return MODEL_SQL + _CHECKED_SQL + f"""
, seq AS (
  SELECT emp_id, start_dt AS d, 0 AS kind, CAST(NULL AS TIMESTAMPTZ) AS rec, CAST(NULL AS BIGINT) AS eid,
         history_id, title_id, salary, CAST(NULL AS VARCHAR) AS etype, CAST(NULL AS DATE) AS val
  FROM employee_job_history WHERE end_dt IS NULL AND start_dt IS NOT NULL AND emp_id IS NOT NULL
  UNION ALL
  SELECT emp_id, effective_dt, 1, recorded_at, event_id, NULL, title_id,
         CASE WHEN salary < 100000000 THEN CAST(salary AS DECIMAL(10,2)) END, event_type, effective_dt
  FROM checked WHERE reject_reason IS NULL AND event_type IN ({kinds})
),
nx AS (
  SELECT *, first_value(val IGNORE NULLS) OVER (
    PARTITION BY emp_id ORDER BY d, kind, rec NULLS FIRST, eid NULLS FIRST, history_id NULLS FIRST
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_d
  FROM seq
)
SELECT history_id, emp_id, title_id, salary, start_dt, end_dt FROM employee_job_history
WHERE NOT (end_dt IS NULL AND start_dt IS NOT NULL AND emp_id IS NOT NULL)
UNION ALL
SELECT history_id, emp_id, title_id, salary, d, next_d FROM nx WHERE kind = 0
UNION ALL
SELECT (SELECT coalesce(max(history_id), 0) FROM employee_job_history) + row_number() OVER (ORDER BY emp_id, d, eid),
       emp_id, title_id, salary, d, next_d
FROM nx WHERE kind = 1 AND etype = 'CHANGE'
"""


APPLY_POSITION_EVENTS_SQL = _apply_sql("'CHANGE', 'LEAVE'")
CHANGE_POSITIONS_SQL = _apply_sql("'CHANGE'")

CLOSE_POSITIONS_SQL = MODEL_SQL + _CHECKED_SQL + """
, leave AS (SELECT emp_id, min(effective_dt) AS l FROM checked WHERE reject_reason IS NULL AND event_type = 'LEAVE' GROUP BY emp_id)
SELECT h.history_id, h.emp_id, h.title_id, h.salary, h.start_dt,
       CASE WHEN h.end_dt IS NULL AND h.start_dt <= v.l THEN v.l ELSE h.end_dt END AS end_dt
FROM employee_job_history h LEFT JOIN leave v ON v.emp_id = h.emp_id
"""
