"""Operators built to spread hot keys: compared with a plain computation."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit.operators import keys as KEYS
from rosterkit.operators.joins import join_splitting_hot_keys
from rosterkit.plans.model import Model


@pytest.fixture
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", old)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _skewed_rows(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rnd.randrange(60):03d}"
        value = rnd.choice([None, None, None, rnd.randrange(1000)])
        rows.append((key, i, value))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "k string, seq int, v int")


def test_dense_ids_match_row_number(spark, many_partitions):
    df = _skewed_rows(spark)
    order = [F.col("k").asc(), F.col("seq").asc()]
    got = KEYS.assign_dense_ids(df, order, "id").select("k", "seq", "id")
    want = df.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("long")).select("k", "seq", "id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_dense_ids_start_column(spark):
    df = spark.createDataFrame([("b",), ("a",)], "n string")
    got = KEYS.assign_dense_ids(df, [F.col("n")], "id", start=F.lit(41)).orderBy("id").collect()
    assert [(r["n"], r["id"]) for r in got] == [("a", 41), ("b", 42)]


def test_join_splitting_hot_keys_equals_plain_join(spark):
    df = _skewed_rows(spark)
    other = spark.createDataFrame([("HOT", "h"), ("K001", "one"), ("K002", "two")], "k string, label string")
    for how in ("inner", "left"):
        got = join_splitting_hot_keys(df, other, "k", how, min_rows=10)
        want = df.join(other, "k", how)
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_first_per_key_prefers_smallest_rank(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), ("a", None, "z"), ("b", 2, "w")], "k string, r int, payload string"
    )
    got = KEYS.first_per_key(df, ["k"], [F.col("r").isNull(), F.col("r")], ["payload"])
    assert {r["k"]: r["payload"] for r in got.collect()} == {"a": "y", "b": "w"}


def test_first_per_key_returns_a_column_ranked_by_name(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 0, "w")], "k string, r int, payload string")
    best = KEYS.first_per_key(df, ["k"], ["r"], ["r", "payload"])
    assert {tuple(r) for r in best.collect()} == {("a", 1, "y"), ("b", None, "z")}
