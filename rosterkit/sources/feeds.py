"""Readers for the feeds and policy tables around the extract, each with its
declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit import spec


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def position_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "position_events", spec.POSITION_EVENT_SCHEMA)


def title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "title_requests", spec.TITLE_REQUEST_SCHEMA)


def name_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "name_searches", spec.NAME_SEARCH_SCHEMA)


def policy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "policy_events", spec.POLICY_EVENT_SCHEMA)


def object_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "object_columns", spec.OBJECT_COLUMN_SCHEMA)


def access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "access_requests", spec.ACCESS_REQUEST_SCHEMA)
