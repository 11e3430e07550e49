"""Generic edit, shape and comparison operators on invented rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.operators.audit import diff
from rosterkit.operators.joins import decode
from rosterkit.operators.mutate import delete_where, reference_counts, update_where


def _titles(spark):
    return spark.createDataFrame([(1, "Analyst"), (2, "Clerk"), (3, None)], "title_id int, title_nm string")


def test_update_sees_the_old_row_and_keeps_ids(spark):
    df = _titles(spark)
    out = update_where(
        df, F.col("title_nm") == "Clerk",
        {"title_nm": F.concat(F.col("title_nm"), F.lit("!")), "title_id": F.col("title_id") * 10},
    )
    assert sorted(out.collect(), key=lambda r: r[0]) == [(1, "Analyst"), (3, None), (20, "Clerk!")]


def test_delete_keeps_rows_where_predicate_is_null(spark):
    out = delete_where(_titles(spark), F.col("title_nm") != "Analyst")
    assert sorted(r["title_id"] for r in out.collect()) == [1, 3]


def test_reference_counts_zero_when_unused(spark):
    history = spark.createDataFrame([(1,), (1,), (None,)], "title_id int")
    got = {r["title_id"]: r["referencing_rows"] for r in reference_counts(_titles(spark), "title_id", history, "title_id").collect()}
    assert got == {1: 2, 2: 0, 3: 0}


def test_decode_inner_and_optional(spark):
    people = spark.createDataFrame([("E1", 1), ("E2", None), ("E3", 9)], "emp_id string, edu_id int")
    edu = spark.createDataFrame([(1, "Doctorate")], "edu_id int, edu_level string")
    assert [r["emp_id"] for r in decode(people, edu, "edu_id").collect()] == ["E1"]
    assert sorted(r["emp_id"] for r in decode(people, edu, "edu_id", "left").collect()) == ["E1", "E2", "E3"]


def test_diff_reports_inserted_deleted_updated(spark):
    before = spark.createDataFrame([("E1", "a", None), ("E2", "b", "x"), ("E3", "c", None)], "k string, v string, w string")
    after = spark.createDataFrame([("E1", "a", None), ("E2", "b", "y"), ("E4", "d", None)], "k string, v string, w string")
    got = {r["k"]: r["change_type"] for r in diff(before, after, "k", ["v", "w"]).collect()}
    assert got == {"E2": "updated", "E3": "deleted", "E4": "inserted"}
