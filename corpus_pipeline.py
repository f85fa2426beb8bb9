"""From raw documents to token ids in five steps, each over all that the step before kept.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and ``benchmark.parquet``.
Each stage takes the session, its documents and the folder; its result is written as
Parquet under the shared state folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_pairs import encoded, read_vocabulary
from fleetlake.llm.contamination import contamination, is_contaminated
from fleetlake.llm.jobs import table, vocabulary_path
from fleetlake.llm.languages import UNKNOWN, detect, learn
from fleetlake.llm.near_copies import near_copies
from fleetlake.llm.suffixes import remove_repeats
from fleetlake.sources.staging import stored


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, or in several; a missing ``lang`` is filled in with the main one."""
    found = detect(documents, learn(documents)).where(F.col("lang_pred") != UNKNOWN)
    filled = F.col("carried").withField("lang", F.coalesce("carried.lang", "lang_pred"))
    return found.select(filled.alias("carried")).select("carried.*")


def one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies, where no id comes first.

    Documents are told apart by id and text, so different texts without an id, or
    with the same one, all stay; of rows that agree in both one stays.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text", F.struct("*").alias("carried"))
    groups = near_copies(keyed, "key").join(keyed.select("key", "doc_id").distinct(), "key")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    return keyed.select("key", "carried").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("carried.*")


def without_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that occur earlier; characters cut in half go, and so do documents left blank."""
    rest = remove_repeats(documents, keep=[c for c in documents.columns if c not in ("text", "n_chars")])
    text = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    return rest.select("carried.*", text.alias("text")).where(F.trim("text") != "").withColumn(
        "n_chars", F.char_length("text").cast("long")).select(documents.columns)


def without_benchmark_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return contamination(documents, table(spark, folder, "benchmark")).where(~is_contaminated()).select("carried.*")


def as_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids (packed unsigned 32-bit integers) of every document, with its id, language and source."""
    return encoded(documents, read_vocabulary(vocabulary_path())).select(
        "carried.doc_id", "carried.lang", "carried.source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near-copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_texts),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the last one's rows are returned."""
    documents = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
