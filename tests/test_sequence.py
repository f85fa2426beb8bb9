"""Hour-bucketed sequences give the same positions and pairs as one window per key."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.paths import trip_pings
from fleetlake.operators.sequence import PREV, Sequence
from fleetlake.schema import ENVELOPE

ORDER = ["t", "a", "x"]


def test_positions_and_pairs_match_a_plain_window(spark):
    rnd = random.Random(11)
    t0 = datetime(2026, 3, 1)
    rows = []
    for key in ("hot", "cold", None):
        n = 3000 if key == "hot" else 40
        for i in range(n):
            t = t0 + timedelta(minutes=rnd.randint(0, 60 * 72))
            rows.append((key, t, rnd.choice([None, 1, 2]), float(rnd.randint(0, 3))))
    rows += rows[:25]  # repeated rows are interchangeable in the order
    df = spark.createDataFrame(rows, "k string, t timestamp, a int, x double")
    seq = Sequence(df, ["k"], ORDER, ["t", "a", "x"])
    got = {(r.k, r._seq): (r.t, r.a, r.x, None if r._prev is None else tuple(r._prev), r._total)
           for r in seq.positioned().collect()}
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    plain = df.withColumn("_seq", F.row_number().over(w)) \
        .withColumn("_p", F.lag(F.struct("t", "a", "x")).over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    exp = {(r.k, r._seq): (r.t, r.a, r.x, None if r._p is None else tuple(r._p), r._n) for r in plain.collect()}
    assert got == exp
    pairs = sorted(((r.k, tuple(r.prev), tuple(r.cur)) for r in seq.pairs().collect()), key=repr)
    expected_pairs = sorted(((k, v[3], v[:3]) for (k, s), v in exp.items() if v[3] is not None), key=repr)
    assert pairs == expected_pairs
    assert len({k for k, _ in got}) == 3
    assert spark.createDataFrame(rows, df.schema).where(F.col("k").isNull()).count() > 0
    assert seq.rows.select(PREV).count() == len(rows)


def test_trip_pings_are_not_shuffled_again_to_get_their_numbers(spark):
    plan = trip_pings(spark.createDataFrame([], ENVELOPE).repartition(2))._jdf.queryExecution().executedPlan().toString()
    # A NULL-safe join shuffles by coalesced keys, whatever the rows were shuffled by before.
    assert "hashpartitioning(vehicle_id" in plan and "hashpartitioning(coalesce" not in plan
