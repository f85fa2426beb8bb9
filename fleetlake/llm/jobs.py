"""One runnable job per operator: ``job(spark, folder)`` reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .archives import read_archives, write_archives
from .byte_pairs import encoded, read_vocabulary, token_counts
from .contamination import contamination, is_contaminated
from .fingerprints import edited_fingerprints
from .languages import detect, learn
from .lengths import context_limits
from .near_copies import near_copies
from .pages import main_texts
from .suffixes import remove_repeats
from .url_filters import judged_urls

VOCABULARY = "byte_bpe_50k.json"
# Hosts and starts of paths; the longest rule that fits decides.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats earlier passages of 100 bytes, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "carried.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near-copies over shingles of four words; the smallest id of a group is kept."""
    return near_copies(table(spark, folder, "documents"), words=4).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words inside benchmark passages and the items they come from."""
    found = contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("carried.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, with repeated payloads as revisits."""
    return read_archives(write_archives(table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its tokens and the digest of the text they give back."""
    rows = encoded(table(spark, folder, "documents").select("doc_id", "text"), read_vocabulary(vocabulary_path()))
    return rows.select("carried.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Documents are held out by a checksum of their id (a null id counts as empty
    text), so accuracy can be measured on rows that taught nothing.
    """
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = detect(documents.select("doc_id", "text"), learn(documents.where(~held_out)))
    return found.select("carried.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    rows = edited_fingerprints(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def context_limit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents, in documents and tokens."""
    return context_limits(token_counts(table(spark, folder, "documents").select("text"), read_vocabulary(vocabulary_path())))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judged_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "carried.page_id", "host", "path", "rule", "verdict")
