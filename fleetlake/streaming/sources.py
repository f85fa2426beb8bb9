"""Streaming sources: the bronze event log, landed files and landed-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ENVELOPE
from ..sources.hidden_files import HiddenFiles

# By default a file that is a week older than the newest one is skipped for good.
ANY_AGE = "36500d"

LINES_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def _as_glob(path: str) -> str:
    """``path`` as a pattern that matches only itself: a file source then takes a single file
    and a folder of part files alike."""
    return path.rstrip("/")[:-1] + f"[{path.rstrip('/')[-1]}]"


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bronze table at ``path``, one Parquet file or a folder of them, as a stream with the envelope schema."""
    reader = spark.readStream.schema(ENVELOPE).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def landed_lines_stream(spark: SparkSession, root: str, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly landed files under ``root``, whatever their names and however old they are.

    Each row has the size of its file (``byte_size``), which tells when an object is whole.  Spark's file source
    keeps account of most files itself; those it would skip for their names come from ``hidden_files``, which
    keeps its account in the shared folder ``log``.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = root.rstrip("/") + "/"
    files = reader.load(root).select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("byte_size"), "value")
    rel = F.expr(f"substring(_path, locate('{base}', _path) + {len(base)})")
    pieces = files.select(rel.alias("object_name"), F.posexplode(F.split("value", "\n")).alias("_i", "line"),
                          F.size(F.split("value", "\n")).alias("_n"),
                          F.col("value").endswith("\n").alias("_trailing"), "byte_size")
    shown = pieces.where(~(F.col("_trailing") & (F.col("_i") == F.col("_n") - 1))).select(
        "object_name", (F.col("_i") + 1).cast("int").alias("line_number"), "line", "byte_size")
    spark.dataSource.register(HiddenFiles)
    hidden = spark.readStream.format("hidden_files").options(path=root, log=log).load()
    return shown.unionByName(hidden.where("line is not null").select(*shown.columns))


def lines_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed lines at ``path`` (one Parquet file or a folder of them) as a stream."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", ANY_AGE).parquet(_as_glob(path))
