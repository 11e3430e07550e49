"""Jobs that keep state: a stop between the output and its record, then a rerun."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rosterkit.plans import clean as C
from rosterkit.plans import feed
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.sources import deliveries
from rosterkit.sources import extract as X
from rosterkit.spec import POSITION_EVENT_SCHEMA
from rows import extract_rows


def _rows(spark):
    # Invented people: the third delivery is missing at first.
    return extract_rows(spark, *({"emp_id": f"E{b}", "batch_id": b, "job_title": f"Title {b}"} for b in (1, 2, 3, 4)))


def test_unreadable_ledger_is_not_taken_as_empty(spark, scratch):
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        deliveries.append_deliveries(_rows(spark), "nosuchscheme://x/y")


def test_late_events_change_the_history_as_if_in_time(spark, scratch):
    model = M.build_model(C.clean_staging(X.stage_rows(extract_rows(spark, {}))))
    names = [f.name for f in POSITION_EVENT_SCHEMA.fields]
    # Made-up job changes: the one of July arrives after that of August.
    july, august, leave = (
        (1, "CHANGE", dt.date(2026, 7, 1), 10), (2, "CHANGE", dt.date(2026, 8, 1), 20), (3, "LEAVE", dt.date(2026, 9, 1), None),
    )

    def apply(folder, *events):
        rows = [
            {"event_id": n, "emp_id": "E000000001", "event_type": kind, "effective_dt": day, "job_title": "Analyst", "salary": pay, "recorded_at": dt.datetime(2026, 7, n)}
            for n, kind, day, pay in events
        ]
        table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], POSITION_EVENT_SCHEMA)
        out = feed.apply_position_feed(model.employee_job_history, model.employee, model.job_title, table, f"{scratch}/{folder}")
        return sorted(tuple(r) for r in out.collect())

    at_once = apply("one", july, august, leave)
    apply("three", august)
    open_once = apply("three", august, july)
    assert [str(r[4]) for r in open_once if r[5] is None] == ["2026-08-01"]
    assert apply("three", leave) == at_once


def test_share_is_rounded_once(spark):
    # 200 of 400,001 positions are 0.04999987...%: rounded to six digits first, that would become 0.1.
    number = F.col("id")
    people = spark.range(400_001).select(
        F.format_string("E%09d", number).alias("emp_id"), F.when(number < 200, "Small").otherwise("Large").alias("department_nm")
    )
    extract = extract_rows(spark, {}).drop("emp_id", "department_nm").crossJoin(people)
    model = M.build_model(C.clean_staging(X.stage_rows(extract)))
    assert {r.department: r.share_pct for r in R.department_workforce(model).collect()} == {"Small": 0.0, "Large": 100.0}
