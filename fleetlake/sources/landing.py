"""Landed objects: newline-delimited JSON files in a landing folder, or their lines as a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from .hidden_files import HiddenFiles

# An object name that starts with a calendar date: YYYY-MM-DD.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
# Names of files and folders that Spark's file sources skip.
HIDDEN = r"(^|/)[_.]"


def name_date(object_name: Column) -> Column:
    """The real calendar date an object name starts with, else NULL."""
    return F.when(object_name.rlike(DATE_PREFIX),
                  F.try_to_date(F.substring(object_name, 1, 10), "yyyy-MM-dd"))


def select_objects(objects: DataFrame, filter_date: str | None, full_load: bool) -> DataFrame:
    """Objects chosen by a load: all of them, or those whose name starts with ``filter_date``.

    The prefix is literal and case-sensitive; a month such as ``2026-03``
    selects the whole month.
    """
    if not isinstance(full_load, bool):
        raise TypeError("full_load must be a bool")
    if full_load:
        return objects
    if filter_date is None:
        raise ValueError("filter_date is required unless full_load is set")
    return objects.where(F.col("object_name").startswith(F.lit(filter_date)))


def _glob_escape(text: str) -> str:
    return "".join("\\" + c if c in "*?[]{}\\" else c for c in text)


def _source(root: str, prefix: str | None) -> str:
    """A path glob for the names that start with ``prefix``, so other days' files are never opened."""
    return f"{root.rstrip('/')}/{_glob_escape(prefix)}*" if prefix else root


def _shown(root: str, path: Column) -> tuple[Column, Column]:
    """The name under ``root`` of a file's ``path``, and whether Spark's file sources list it wherever they start."""
    base = root.rstrip("/") + "/"
    name = F.substr(path, F.locate(base, path) + len(base))
    return name, ~name.rlike(HIDDEN)


def _hidden(spark: SparkSession, root: str, prefix: str | None) -> DataFrame:
    spark.dataSource.register(HiddenFiles)
    return spark.read.format("hidden_files").options(path=root, prefix=prefix or "").load()


def _loaded(reader: DataFrameReader, source: str) -> DataFrame | None:
    """The files at ``source``, or None if there are none."""
    try:
        return reader.option("recursiveFileLookup", True).load(source)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def read_landed_files(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Lines of every file under ``root``, whatever its name: ``object_name`` (path relative to root), ``line_number``, ``line``.

    Lines end at newlines only.  Large files are read in blocks by several
    tasks: a line's number is its place in its block plus the lines of the
    blocks before it.  Files whose names start with ``_`` or ``.`` are read by one
    task each.  With ``prefix`` only names starting with it are read.
    """
    hidden = _hidden(spark, root, prefix).where("line is not null").select("object_name", "line_number", "line")
    lines = _loaded(spark.read.format("text").option("lineSep", "\n"), _source(root, prefix))
    if lines is None:
        return hidden
    name, shown = _shown(root, F.col("_path"))
    lines = lines.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line"))
    blocks_before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "_path", "_block", F.coalesce(F.sum("_n").over(blocks_before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_order"))
    return lines.withColumn("_place", place).join(blocks, ["_path", "_block"]).where(shown).select(
        name.alias("object_name"), (F.col("_before") + F.col("_place")).cast("int").alias("line_number"), "line").unionByName(hidden)


def landed_objects(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Names of the files under ``root`` (optionally starting with ``prefix``), with their modification time and size."""
    hidden = _hidden(spark, root, prefix).where("line_number is null or line_number = 1").select("object_name", "landed_at", "byte_size")
    files = _loaded(spark.read.format("binaryFile"), _source(root, prefix))
    if files is None:
        return hidden
    name, shown = _shown(root, F.col("path"))
    return files.where(shown).select(name.alias("object_name"), F.col("modificationTime").alias("landed_at"),
                                     F.col("length").alias("byte_size")).unionByName(hidden)
