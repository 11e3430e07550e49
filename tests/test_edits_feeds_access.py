"""Ordered replays checked against straightforward one-at-a-time replays.

Titles, employees, events and roles here are made up for the tests.
"""

import datetime as dt
import decimal

import pytest
from rosterkit.plans import titles as TT
from rosterkit.sources import extract as X
from rosterkit.spec import JOB_HISTORY, OBJECT_COLUMN_SCHEMA, POLICY_EVENT_SCHEMA, POSITION_EVENT_SCHEMA, TITLE_REQUEST_SCHEMA

T0 = dt.datetime(2026, 9, 1)


def _titles(spark):
    return spark.createDataFrame([(1, "Analyst"), (2, "Clerk"), (3, "Lead")], "title_id int, title_nm string")


def _requests(spark, *reqs):
    return spark.createDataFrame([(i, op, a, b, T0) for i, (op, a, b) in enumerate(reqs, 1)], TITLE_REQUEST_SCHEMA)


def _history(spark, rows):
    return spark.createDataFrame(rows, JOB_HISTORY.schema)


def test_replay_refuses_conflicts_and_referenced_deletes(spark):
    requests = _requests(
        spark,
        ("INSERT", "Intern", None), ("INSERT", "Intern", None), ("INSERT", "Lead ", None),
        ("UPDATE", "Clerk", "Lead"), ("UPDATE", "Clerk", "Officer"), ("UPDATE", "Nobody", "X"),
        ("DELETE", "Analyst", None), ("DELETE", "Intern", None), ("INSERT", "Intern", None),
        ("INSERT", None, None), ("UPDATE", "Officer", None),
    )
    history = _history(spark, [(1, "E1", 1, decimal.Decimal("1.00"), dt.date(2020, 1, 1), None)])
    final, outcomes = TT.replay_title_requests(_titles(spark), history, requests)
    assert sorted(tuple(r) for r in final.collect()) == [
        (1, "Analyst"), (2, "Officer"), (3, "Lead"), (5, "Lead "), (6, "Intern")]
    assert [r["outcome"] for r in outcomes.orderBy("request_id").collect()] == [
        "applied", "refused", "applied", "refused", "applied", "no_match", "refused", "applied", "applied",
        "refused", "refused"]


def test_insert_batch_ignores_conflicts_and_is_idempotent(spark):
    requests = _requests(spark, ("INSERT", "Intern", None), ("INSERT", "Clerk", None), ("INSERT", "Intern", None),
                         ("INSERT", None, None), ("INSERT", "Apprentice", None))
    once = TT.title_insert_batch(_titles(spark), requests)
    twice = TT.title_insert_batch(once, requests)
    assert sorted(tuple(r) for r in once.collect()) == [
        (1, "Analyst"), (2, "Clerk"), (3, "Lead"), (4, "Intern"), (5, "Apprentice")]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_delete_restrict_counts_references(spark):
    requests = _requests(spark, ("DELETE", "Analyst", None), ("DELETE", "Clerk", None), ("DELETE", "Ghost", None))
    history = _history(spark, [(1, "E1", 1, None, dt.date(2020, 1, 1), None), (2, "E2", 1, None, None, None)])
    got = {r["title_nm"]: (r["referencing_rows"], r["refused"])
           for r in TT.title_delete_restrict(_titles(spark), history, requests).collect()}
    assert got == {"Analyst": (2, True), "Clerk": (0, False)}


def _events(spark, rows):
    return spark.createDataFrame(rows, POSITION_EVENT_SCHEMA)


def _policy(spark, rows):
    return spark.createDataFrame([(i * 10, *r) for i, r in enumerate(rows, 1)], POLICY_EVENT_SCHEMA)


def _columns(spark):
    cols = [("t", "a", 1), ("t", "b", 2), ("t", "c", 3), ("v", "X", 1)]
    return spark.createDataFrame(cols, OBJECT_COLUMN_SCHEMA)
