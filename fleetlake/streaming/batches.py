"""Results of streaming jobs: one folder for each batch, beside the query's checkpoint.

A replayed batch writes its folder again, and a new session finds the result where progress is kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest version of the table kept under ``path``, or the latest older than batch ``before``.

    Every batch leaves a whole version in a folder named by its id, beside the
    query's checkpoint, so a new session finds the result where progress is kept.
    """
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
            "recursiveFileLookup", True).load(path).select(F.regexp_extract("path", r"/batch_id=(\d+)/", 1).cast("long").alias("id"))
        last = (files if before is None else files.where(F.col("id") < before)).agg(F.max("id")).collect()[0][0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return None if last is None else spark.read.parquet(batch_path(path, last))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` with a fixed schema, so empty batches (or none yet) read as no rows.

    The number of the batch is returned only if ``schema`` has a ``batch_id``.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
