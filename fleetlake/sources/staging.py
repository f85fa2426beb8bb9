"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet under the shared state folder and read back.

    Later steps read the files, so a lost executor never makes Spark repeat the
    work before them.  Each call writes a fresh folder, which stays for the
    cluster's own clean-up of its checkpoint folder.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
