"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


def connected_components(spark: SparkSession, edges: DataFrame, group: str | Sequence[str] = "org") -> DataFrame:
    """Label every node of ``edges`` (``group``, ``src``, ``dst``) with the smallest node of its component.

    Alternates two steps until the edges stay as they are.  Large-star links each
    node's larger neighbours to its smallest neighbour; small-star links its smaller
    neighbours and itself to the smallest.  Rounds grow with the logarithm of the
    longest chain, and no step holds a node's neighbours together: each is a grouped
    minimum and a join.  Each round's edges are written under the shared state folder
    and read back, so lineage stays short; only a count and a checksum come to the
    driver.  ``group`` names no, one or several columns that separate graphs.
    Returns the group columns, ``node`` and ``label``.
    """
    keys = [group] if isinstance(group, str) else list(group)
    path = scratch_path(spark, "components")

    def kept(links: DataFrame, step: str) -> tuple[DataFrame, tuple]:
        links.write.parquet(f"{path}/{step}")
        links = spark.read.schema(links.schema).parquet(f"{path}/{step}")
        return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys, "src", "dst"))).collect()[0])

    # Edges run from the larger node to the smaller; a lone node is an edge to itself.
    links, state = kept(edges.select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .distinct(), "0")
    before, step = None, 0
    while state != before:
        before, step = state, step + 1
        both = links.unionByName(links.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy(*keys, "src").agg(F.least("src", F.min("dst")).alias("low"))
        large = both.where("dst >= src").join(lowest, [*keys, "src"]).select(*keys, F.col("dst").alias("src"),
                                                                           F.col("low").alias("dst")).distinct()
        lowest = large.groupBy(*keys, "src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, [*keys, "src"]).select(
            *keys, F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst")).distinct()
        links, state = kept(small, str(step))
    return links.groupBy(*keys, F.col("src").alias("node")).agg(F.min("dst").alias("label"))
