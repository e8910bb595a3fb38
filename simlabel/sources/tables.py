"""Parquet tables in a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_stream_path(data_dir: str, name: str) -> str:
    """A path for ``readStream`` that finds table ``name`` stored as one file or as a folder.

    File streams need a folder or a glob; the one-character class makes the table path a
    glob that matches exactly it.
    """
    return f"{data_dir.rstrip('/')}/{name}.par[q]uet"
