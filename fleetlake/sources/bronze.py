"""Reading the bronze event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import ENVELOPE


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze events stored as Parquet at ``path``, read with the fixed envelope.

    The explicit schema keeps the read free of inference; Catalyst still prunes
    nested columns and pushes filters into the scan.
    """
    return spark.read.schema(ENVELOPE).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    if name == "api_events":
        return read_bronze(spark, table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))
