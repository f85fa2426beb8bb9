"""What every context limit keeps of a corpus, from an exact histogram of token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stored

BLOCK = 1024


def context_limits(counts: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per distinct length, as a context limit for the whole corpus.

    ``documents`` have exactly this many tokens; ``longer`` have more.
    ``tokens_fitting`` are the tokens of documents that fit, ``tokens_truncated``
    those left when every document is cut at the limit, and ``share_fitting`` the
    share of documents that fit, so the smallest limit with a share of at least q is
    the q-quantile.  For a limit L between two rows, cut texts hold the lower row's
    ``tokens_truncated`` plus ``longer`` times the distance.  Null counts are left out.

    Sums run from the longest length down, first inside blocks of ``BLOCK`` lengths
    and then over the blocks' totals, so no task sorts the whole histogram.  The
    histogram is written once: both sums read it, and texts are encoded only once.
    """
    length = F.col("context_limit")
    histogram = stored(counts.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("context_limit"))
                       .agg(F.count("*").alias("documents")), "lengths").withColumn("block", F.floor(length / BLOCK))
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * length).alias("t"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"),
                           F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
                           F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("later_documents")
    tokens = F.coalesce(F.sum(F.col("documents") * length).over(inside), F.lit(0)) + F.col("later_tokens")
    return histogram.join(blocks, "block").select(
        "context_limit", "documents", longer.alias("longer"), (F.col("all_tokens") - tokens).alias("tokens_fitting"),
        "all_documents").select(
        "context_limit", "documents", "longer", "tokens_fitting",
        (F.col("tokens_fitting") + F.col("longer") * length).alias("tokens_truncated"),
        (1 - F.col("longer") / F.col("all_documents")).alias("share_fitting"))
