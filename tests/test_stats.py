"""Exact nearest-rank percentiles against a sort in Python, on awkward built groups."""

import math
import random

from fleetlake.operators.stats import nearest_rank_percentiles


def nearest_rank(values, p):
    values = sorted(values)
    return values[max(1, math.ceil(p * len(values))) - 1]


def test_percentiles_match_sorting(spark):
    rnd = random.Random(3)
    rows = []
    rows += [("skewed", 1_000_000 + rnd.randint(-3, 3)) for _ in range(5000)]
    rows += [("wide", rnd.randint(-2 ** 62, 2 ** 62)) for _ in range(3000)]
    rows += [("one", 42)]
    rows += [("ties", 7) for _ in range(10)] + [("ties", 8)]
    rows += [(None, rnd.randint(-10, 10)) for _ in range(50)]
    rows += [("nulls", None), ("nulls", 5)]
    df = spark.createDataFrame(rows, "g string, v long")
    ps = {"p50": 0.5, "p95": 0.95, "p1": 0.01, "p100": 1.0}
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", ps).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in ps.items():
            assert getattr(got[g], name) == nearest_rank(values, p), (g, name)
