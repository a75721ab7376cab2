"""Loading the chart tables stored as Parquet in one folder.

``trend_rows`` holds raw records as delivered text, ``chart_places`` the typed
ranked chart and ``source_lines`` the physical lines of delivered files.  The
readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into each Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot records: 16 text fields plus country, source_file and line_no."""
    return read_table(spark, data_dir, "trend_rows")


def chart_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked chart: typed snapshot fields, ranking and country."""
    return read_table(spark, data_dir, "chart_places")


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of delivered files: file_name, line_no, line, eol."""
    return read_table(spark, data_dir, "source_lines")
