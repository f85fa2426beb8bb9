"""Streaming jobs fed in several micro-batches in shuffled order, against their batch definitions."""

import os

import duckdb
import pytest

from fleetlake import jobs
from fleetlake.operators import gold, lifecycle, monitoring, paths, silver
from fleetlake.sources.bronze import read_bronze
from fleetlake.sources.staging import stored
from fleetlake.streaming import daily_gold
from fleetlake.streaming import jobs as streams
from fleetlake.streaming.batches import version
from fleetlake.streaming.daily_gold import gold_by_day, update_gold
from fleetlake.streaming.sources import bronze_stream
from tests.compare import _norm

PARTS = 5


@pytest.fixture(scope="module")
def split_bronze(data_dir, tmp_path_factory):
    """The odd sample's bronze rows spread over several files, in shuffled order."""
    src = os.path.join(data_dir, "odd", "api_events.parquet")
    out = tmp_path_factory.mktemp("bronze_parts")
    for i in range(PARTS):
        duckdb.sql(f"""COPY (SELECT * FROM (SELECT *, row_number() OVER () AS _r FROM '{src}')
                    WHERE hash(_r * 7919) % {PARTS} = {i}) TO '{out}/part-{i}.parquet' (FORMAT parquet)""")
    return str(out), src


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def stream(spark, folder):
    return bronze_stream(spark, folder, max_files_per_trigger=1).drop("_r")


def test_vehicle_events_stream_is_exact_and_restartable(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = rows(streams.stream_vehicle_events(spark, stream(spark, folder), out, ck))
    again = rows(streams.stream_vehicle_events(spark, stream(spark, folder), out, ck))
    expected = rows(silver.vehicle_events(read_bronze(spark, src)))
    assert first == expected == again


def test_track_metrics_stream_equals_batch_gold(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    got = streams.stream_track_metrics(spark, stream(spark, folder), str(tmp_path / "store"),
                                       str(tmp_path / "gold"), str(tmp_path / "ck"))
    b = read_bronze(spark, src)
    expected = gold.vehicle_operations_metrics(silver.vehicle_events(b), silver.operating_period_events(b))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e)
    for x, y in zip(g, e):
        assert x[:3] == y[:3] and x[4:] == y[4:]
        assert (x[3] is None and y[3] is None) or x[3] == pytest.approx(y[3], rel=1e-9)


def test_a_batch_rewrites_only_the_days_it_touches(spark, split_bronze, tmp_path):
    home, source = str(tmp_path / "gold"), read_bronze(spark, split_bronze[1])
    update_gold(spark, source.where("at < '2026-03-20'"), home, 0)
    before = {r.day: r.batch for r in version(spark, f"{home}/manifest").collect()}
    late = source.where("at >= '2026-03-20' and on = 'vehicle' and data.location.at >= '2026-03-12' and data.location.at < '2026-03-13'")
    late = late.unionByName(source.where("at < '2026-03-12' and on = 'vehicle' and data.location.at >= '2026-03-11'").limit(3))
    for _ in range(2):  # a replay writes the same again
        update_gold(spark, late, home, 1)
        after = {r.day: r.batch for r in version(spark, f"{home}/manifest").collect()}
        assert 0 < sum(batch == 1 for batch in after.values()) < len(after) / 2 and before.keys() <= after.keys()
        everything = source.where("at < '2026-03-20'").unionByName(late)
        expected = gold.vehicle_operations_metrics(silver.vehicle_events(everything), silver.operating_period_events(everything))
        columns = [c for c in expected.columns if c != "total_distance_meter"]
        assert rows(gold_by_day(spark, home), columns) == rows(expected, columns)


def test_a_first_batch_looks_up_no_touched_tracks(spark, split_bronze, tmp_path, monkeypatch):
    looked_up = []
    monkeypatch.setattr(daily_gold, "stored", lambda frame, purpose: looked_up.append(purpose) or stored(frame, purpose))
    home, source = str(tmp_path / "gold"), read_bronze(spark, split_bronze[1])
    update_gold(spark, source.where("at < '2026-03-20'"), home, 0)
    assert looked_up == []
    update_gold(spark, source.where("at >= '2026-03-20'"), home, 1)
    assert looked_up == ["touched-tracks"]


def test_last_position_stream(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    got = streams.stream_vehicle_last_position(spark, stream(spark, folder), str(tmp_path / "last_pos"),
                                               str(tmp_path / "ck"))
    expected = paths.last_known_position(monitoring.located_pings(read_bronze(spark, src)))
    assert rows(got) == rows(expected, got.columns)


def test_jobs_read_table_folders_and_a_new_session_finds_their_results(spark, split_bronze, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    source = read_bronze(spark, split_bronze[1])
    source.repartition(3).write.parquet(str(folder / "api_events.parquet"))
    for name in ("landing_lines", "landing_objects"):
        spark.read.parquet(os.path.join(os.path.dirname(split_bronze[1]), f"{name}.parquet")).repartition(
            2).write.parquet(str(folder / f"{name}.parquet"))
    runs = [jobs.stream_vehicle_events, jobs.ingest_new_files_stream, jobs.stream_vehicle_last_position, jobs.stream_active_periods,
            jobs.stream_late_ping_monitor, jobs.stream_active_vehicles_windows, jobs.stream_track_metrics]
    first = [rows(job(spark, str(folder))) for job in runs]
    assert all(first)
    # A new session has an empty catalog of its own; only the files under the state folder remain.
    again = [rows(job(spark.newSession(), str(folder))) for job in runs]
    assert first == again
    assert first[0] == rows(silver.vehicle_events(source))
    last = paths.last_known_position(monitoring.located_pings(source))
    assert first[2] == rows(last, paths.LAST_POSITION_COLUMNS)
    # New input is merged into what was kept.
    source.limit(50).write.mode("append").parquet(str(folder / "api_events.parquet"))
    assert len(rows(jobs.stream_vehicle_last_position(spark, str(folder)))) == len(first[2])


def test_active_periods_stream(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    got = streams.stream_active_periods(spark, stream(spark, folder), str(tmp_path / "periods"), str(tmp_path / "ck"))
    expected = lifecycle.current_periods(lifecycle.period_versions(lifecycle.period_events(read_bronze(spark, src))))
    assert rows(got) == rows(expected, got.columns)


def test_late_ping_monitor_stream(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    got = streams.stream_late_ping_monitor(spark, stream(spark, folder), str(tmp_path / "late"), str(tmp_path / "ck"))
    expected = duckdb.sql(f"""
        SELECT organization_id, timezone('UTC', date_trunc('hour', timezone('UTC', "at"))) AS arrival_hour,
               count(*) AS late_pings, count(DISTINCT data.id) AS vehicles,
               max((epoch_us("at") - epoch_us(data.location."at")) / 1e6) / 3600.0 AS max_delay_hours
        FROM '{src}' WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL
          AND data.location."at" IS NOT NULL AND "at" IS NOT NULL
          AND (epoch_us("at") - epoch_us(data.location."at")) / 1e6 > 7200
        GROUP BY 1, 2""").fetchall()
    g = rows(got)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert [x[:4] for x in g] == [x[:4] for x in e]
    assert [x[4] for x in g] == pytest.approx([x[4] for x in e])


def test_active_vehicle_windows_stream(spark, split_bronze, tmp_path):
    folder, src = split_bronze
    got = streams.stream_active_vehicles_windows(
        spark, stream(spark, folder), str(tmp_path / "windows"), str(tmp_path / "w"), str(tmp_path / "late"),
        str(tmp_path / "ck"))
    expected = duckdb.sql(f"""
        WITH p AS (SELECT organization_id, data.id AS v, data.location."at" AS t FROM '{src}'
          WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL AND data.location."at" IS NOT NULL
            AND "at" IS NOT NULL AND epoch_us("at") - epoch_us(data.location."at") <= 7200000000)
        SELECT organization_id, timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', t))) AS ws,
               timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', t)) + INTERVAL 5 MINUTE) AS we,
               count(DISTINCT v), count(*)
        FROM p GROUP BY 1, 2, 3""").fetchall()
    assert rows(got) == sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    late = spark.read.parquet(str(tmp_path / "late")).count()
    assert late == duckdb.sql(f"""SELECT count(*) FROM '{src}' WHERE "on" = 'vehicle' AND event = 'update'
        AND data.id IS NOT NULL AND data.location."at" IS NOT NULL
        AND ("at" IS NULL OR epoch_us("at") - epoch_us(data.location."at") > 7200000000)""").fetchall()[0][0]
    emitted = spark.read.parquet(str(tmp_path / "w"))
    assert emitted.count() == emitted.select("organization_id", "window_start").distinct().count()
