"""Parquet tables in a source folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters are pushed into the Parquet scan by Spark."""
    return spark.read.parquet(table_path(source_dir, name))
