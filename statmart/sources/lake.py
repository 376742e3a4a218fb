"""Reading the stored Parquet tables in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored Parquet table; filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed observation lake table."""
    return read_table(spark, tables_dir, "observations")


def read_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched extract lines, every field still text."""
    return read_table(spark, tables_dir, "extract_lines")
