"""Objects picked up as they land: whole, once, whatever their names, ages and batches."""

import os
import random

import duckdb

from fleetlake import jobs
from fleetlake.operators import gold, silver
from fleetlake.plans.ingest import parse_lines
from fleetlake.streaming.landing import ingest_new_objects, live_distance_report, rejected_lines
from fleetlake.streaming.sources import landed_lines_stream, lines_table_stream
from tests.test_ingest import stats, table
from tests.test_streaming import rows


def scattered(data_dir, folder, parts):
    """The odd sample's landed lines, the lines of each object spread over several files."""
    src = os.path.join(data_dir, "odd", "landing_lines.parquet")
    folder.mkdir()
    for i in range(parts):
        duckdb.sql(f"COPY (SELECT * FROM '{src}' WHERE hash(object_name, line_number) % {parts} = {i}) TO '{folder}/{i}.parquet' (FORMAT parquet)")
    return src


def one_file_a_batch(spark, folder):
    return spark.readStream.schema("object_name string, line_number int, line string").option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_objects_spread_over_batches_come_whole_or_not_at_all(spark, data_dir, tmp_path):
    src = scattered(data_dir, tmp_path / "lines", 5)
    home = str(tmp_path / "home")
    sizes = lambda: spark.read.parquet(os.path.join(data_dir, "odd", "landing_objects.parquet"))
    first = rows(ingest_new_objects(spark, one_file_a_batch(spark, tmp_path / "lines"), home, sizes))
    assert first == rows(ingest_new_objects(spark.newSession(), one_file_a_batch(spark, tmp_path / "lines"), home, sizes))
    st = stats(table(data_dir, "odd", "landing_lines"))
    lines = spark.read.parquet(src)
    assert first == rows(parse_lines(lines.where(lines.object_name.isin([n for n, s in st.items() if s[3] == 0]))))
    rejected = rejected_lines(spark, home).collect()
    assert len(rejected) == sum(s[3] for s in st.values()) and all(r.reason for r in rejected)


def test_landed_files_are_picked_up_once_as_they_arrive(spark, tmp_path):
    """The landed events are made up for the test."""
    landing = tmp_path / "landing"
    (landing / "_tmp").mkdir(parents=True)

    def pick_up():
        lines = landed_lines_stream(spark, str(landing), str(tmp_path / "log"))
        return sorted((r.object_name, r.line_number, r.event) for r in ingest_new_objects(spark, lines, str(tmp_path / "home")).collect())

    (landing / "2026-03-01.json").write_text('{"event": "create"}\n\n{"event": "delete"}\n')
    found = [("2026-03-01.json", 1, "create"), ("2026-03-01.json", 3, "delete")]
    assert pick_up() == found
    (landing / "2026-03-02.json").write_text('{"event": "update"}\n{"event": 5}\n')
    (landing / "2026-03-03.json").write_text('{"event": "update"}')
    (landing / "_tmp" / "x.json").write_text('{"event": "register"}')
    found += [("2026-03-03.json", 1, "update"), ("_tmp/x.json", 1, "register")]
    assert pick_up() == found == pick_up()
    # A file that is ten days older than those before it.
    (landing / "2026-02-20.json").write_text('{"event": "late"}\n')
    old = (landing / "2026-03-01.json").stat().st_mtime - 10 * 86_400
    os.utime(landing / "2026-02-20.json", (old, old))
    assert pick_up() == [("2026-02-20.json", 1, "late"), *found] == pick_up()
    assert [(r.object_name, r.line_number) for r in rejected_lines(spark, str(tmp_path / "home")).collect()] == [("2026-03-02.json", 2)]


def test_last_line_in_a_later_batch_can_still_reject_an_object(spark, tmp_path):
    folder, home = tmp_path / "lines", str(tmp_path / "home")
    texts = ['{"event": "update"}', '{"event": 5}']
    sizes = lambda: spark.createDataFrame([("a", sum(map(len, texts)) + 2)], "object_name string, byte_size long")
    for number, text in enumerate(texts):
        spark.createDataFrame([("a", number + 1, text)], "object_name string, line_number int, line string").write.mode("append").parquet(str(folder))
        assert ingest_new_objects(spark, lines_table_stream(spark, str(folder)), home, sizes).count() == 0
    assert rejected_lines(spark, home).count() == 1


def test_live_report_equals_the_report_over_all_clean_objects(spark, tmp_path):
    """Periods land after their pings, in other objects and batches; all events are made up for the test."""
    rng = random.Random(2)
    lines = []
    for i in range(240):
        at = f"2026-03-{1 + i // 120:02d}T{i // 10 % 12:02d}:{rng.randrange(60):02d}:00Z"
        lines.append(f'{{"event":"update","on":"vehicle","at":"{at}","organization_id":"o","data":{{"id":"v{i % 5}",'
                     f'"location":{{"lat":{50 + i / 1000},"lng":{4 + rng.random() / 100},"at":"{at}"}}}}}}')
    for i in range(4):
        day = f"2026-03-{1 + i // 2:02d}T"
        lines.append(f'{{"event":"create","on":"operating_period","at":"{day}00:00:00Z","organization_id":"o",'
                     f'"data":{{"id":"p{i}","start":"{day}0{i}:00:00Z","finish":"{day}11:00:00Z"}}}}')
    placed = [(f"object-{i % 7}", i // 7 + 1, line) for i, line in enumerate(lines)] + [("object-bad", 1, "{"), ("object-bad", 2, lines[0])]
    frame = spark.createDataFrame(placed, "object_name string, line_number int, line string")
    sizes = lambda: frame.selectExpr("object_name", "length(line) + 1 as n").groupBy("object_name").sum("n").toDF("object_name", "byte_size")
    folder, home = tmp_path / "lines", str(tmp_path / "home")
    folder.mkdir()
    for part in range(3):
        frame.where(f"pmod(xxhash64(object_name, line_number), 3) = {part}").coalesce(1).write.mode("append").parquet(str(folder))
        got = live_distance_report(spark.newSession(), lines_table_stream(spark, str(folder)), home, sizes)
    bronze = parse_lines(frame.where("object_name <> 'object-bad'"))
    want = gold.average_distance_by_period(gold.vehicle_operations_metrics(silver.vehicle_events(bronze), silver.operating_period_events(bronze)))
    rounded = lambda df: sorted((r[0], r[1], round(r[2], 6)) for r in df.collect())
    assert rounded(got) == rounded(want) and len(rounded(want)) == 4


def test_live_report_job_runs_again_without_new_objects(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert rows(jobs.live_distance_report(spark, folder)) == rows(jobs.live_distance_report(spark, folder))
