"""Rows of a table beside the rows that come before and after them, without one task sorting all."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import shuffle_partitions

SAMPLES = 50


def ordered(rows: DataFrame, key: str, tie: str, circular: bool = False) -> DataFrame:
    """``rows`` in partitions that are sorted ranges of ``key``, each with its outer neighbours.

    Adds ``beside``: 0 for a partition's own rows, which come in order of ``key`` and
    ``tie``; -1 for copies of the rows just before them and 1 for those just after.
    With ``circular`` the first row follows the last.  ``key`` must not be null.

    Range bounds come from a sample of the keys, which only evens out the partitions;
    the driver sees that sample and two keys of each partition.
    """
    spark, slots = rows.sparkSession, shuffle_partitions(rows.sparkSession)
    keys = rows.select(key)
    share = min(1.0, SAMPLES * slots / max(1, keys.count()))
    sample = sorted(r[0] for r in keys.sample(share, 1).collect())
    cuts = np.array(sample[SAMPLES // 2::max(1, len(sample) // slots)], object if keys.schema[0].dataType.typeName() == "string" else None)

    @F.pandas_udf("int")
    def slot(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "right") if len(cuts) else np.zeros(len(keys)), dtype="int32")

    ends = keys.groupBy(slot(key).alias("slot")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    ends = sorted(ends, key=lambda e: e.slot)
    turned = [ends[-1:] + ends[:-1], ends[1:] + ends[:1]] if circular else [[None] + ends[:-1], ends[1:] + [None]]
    copies = [(e.slot, e.low, e.high, before and before.slot, after and after.slot)
              for e, before, after in zip(ends, *turned)] if ends else []
    kind = keys.schema[0].dataType.simpleString()
    # One row per partition.
    copies = F.broadcast(spark.createDataFrame(copies, f"slot int, low {kind}, high {kind}, before int, after int"))
    place = lambda s, b: F.struct(s.alias("slot"), F.lit(b).alias("beside"))
    places = F.array(place(F.col("slot"), 0), F.when(F.col(key) == F.col("low"), place(F.col("before"), 1)),
                     F.when(F.col(key) == F.col("high"), place(F.col("after"), -1)))
    placed = rows.withColumn("slot", slot(key)).join(copies, "slot", "left").withColumn("place", F.explode(places)) \
        .where("place.slot is not null").select(*rows.columns, "place.*")
    return placed.repartitionById(slots + 1, "slot").sortWithinPartitions("beside", key, tie).drop("slot")
