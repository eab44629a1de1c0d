"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver observation history, columns in table order."""
    return read_table(spark, data_dir, "weather_history").select(*schemas.HISTORY_COLUMNS)


def raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_responses")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_locations")


def daily_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_temperature_store")
