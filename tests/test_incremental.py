"""Incremental gold merge equals a full rebuild, whatever the division of bronze."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import gold, silver
from fleetlake.plans.incremental import merged_gold
from fleetlake.sources.bronze import read_bronze
from tests.compare import _norm


def full(b):
    return gold.vehicle_operations_metrics(silver.vehicle_events(b), silver.operating_period_events(b))


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_equals_full_build(spark, data_dir, seed):
    b = read_bronze(spark, os.path.join(data_dir, "odd", "api_events.parquet"))
    flag = F.rand(seed) < 0.8
    tagged = b.withColumn("_old", flag).cache()
    old = tagged.where("_old").drop("_old")
    new = tagged.where("not _old").drop("_old")
    base = spark.createDataFrame(full(old).collect(), full(old).schema)
    got, exp = rows(merged_gold(tagged.drop("_old"), new, base)), rows(full(tagged.drop("_old")))
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[:3] == e[:3] and g[4:] == e[4:]
        assert (g[3] is None and e[3] is None) or g[3] == pytest.approx(e[3], rel=1e-9)
    tagged.unpersist()
