"""Landing reports, request replay and loads against plain-Python readings of the rules."""

import json
import os
import re
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest

from fleetlake import jobs
from fleetlake.plans import ingest
from fleetlake.sources.landing import landed_objects, read_landed_files
from tests.test_envelope import judge


def table(data_dir, sample, name):
    return duckdb.sql(f"SELECT * FROM '{os.path.join(data_dir, sample, name)}.parquet'").fetchall()


def name_date(name):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", name)
    if not m:
        return None
    try:
        return date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def stats(lines):
    out = {}
    for o, n, line in lines:
        s = out.setdefault(o, [0, 0, 0, 0])
        v = judge(line)
        s[0] += 1
        s[1] += v == "blank"
        s[2] += v == "valid"
        s[3] += v not in ("blank", "valid")
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_inventory(spark, data_dir, sample):
    objects = table(data_dir, sample, "landing_objects")
    st = stats(table(data_dir, sample, "landing_lines"))
    expected = {}
    for name, landed, _ in objects:
        s = st.get(name, [0, 0, 0, 0])
        expected[name] = (name_date(name), landed.replace(tzinfo=None), *s, s[3] == 0)
    got = {r.object_name: tuple(list(r)[1:]) for r in jobs.landing_object_inventory(spark, os.path.join(data_dir, sample)).collect()}
    assert got == expected


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_late_objects(spark, data_dir, sample):
    expected = {}
    for name, landed, _ in table(data_dir, sample, "landing_objects"):
        d = name_date(name)
        if d is None:
            continue
        run = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)
        if landed > run:
            expected[name] = (d, (landed - run).total_seconds() / 3600)
    got = {r.object_name: (r.name_date, r.lateness_hours)
           for r in jobs.late_landing_objects(spark, os.path.join(data_dir, sample)).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1])


def truthy(v):
    return bool(v)


def replay(requests, objects, st):
    out = {}
    for rid, at, body in requests:
        obj = {}
        ok = True
        if body is not None and body.strip() != "":
            try:
                parsed = json.loads(body)
                if parsed is None:
                    obj = {}
                elif isinstance(parsed, dict):
                    obj = parsed
                else:
                    ok = False
            except ValueError:
                ok = False
        if not ok:
            out[rid] = (None, None, "invalid_request", 0, 0)
            continue
        full = truthy(obj.get("full_load", False))
        fd = obj.get("filter_date")
        if fd is None and not full:
            fd = at.astimezone(timezone.utc).strftime("%Y-%m-%d")
        sel = [n for n, landed, _ in objects if landed <= at and (full or n.startswith(fd))]
        nonblank = sum(st.get(n, [0, 0, 0, 0])[0] - st.get(n, [0, 0, 0, 0])[1] for n in sel)
        invalid = sum(st.get(n, [0, 0, 0, 0])[3] for n in sel)
        valid = sum(st.get(n, [0, 0, 0, 0])[2] for n in sel)
        outcome = "empty" if nonblank == 0 else "rejected" if invalid else "loaded"
        out[rid] = (fd, full, outcome, len(sel), valid if outcome == "loaded" else 0)
    return out


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_request_outcomes(spark, data_dir, sample):
    expected = replay(table(data_dir, sample, "ingest_requests"), table(data_dir, sample, "landing_objects"),
                      stats(table(data_dir, sample, "landing_lines")))
    got = {r.request_id: tuple(list(r)[1:])
           for r in jobs.ingest_request_outcomes(spark, os.path.join(data_dir, sample)).collect()}
    assert got == expected
    assert {"loaded", "invalid_request", "empty"} <= {v[2] for v in expected.values()}


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_blocking_lines(spark, data_dir, sample):
    """Every rejected request paired with every object it selects."""
    requests, objects = table(data_dir, sample, "ingest_requests"), table(data_dir, sample, "landing_objects")
    # Requests and objects at the same instant, requests long after the last object, and repeated full loads.
    more = [(10_000 + i, landed + timedelta(days=i % 3), '{"full_load": true}' if i % 2 else json.dumps({"filter_date": name[:i % 12]}))
            for i, (name, landed, _) in enumerate(objects)]
    requests = [*requests, *more]
    lines = table(data_dir, sample, "landing_lines")
    outcomes = replay(requests, objects, stats(lines))
    blocked, loaded = {}, {}
    for rid, at, _ in requests:
        prefix, full, outcome, *_ = outcomes[rid]
        for name, landed, _ in objects:
            if outcome in ("rejected", "loaded") and landed <= at and (full or name.startswith(prefix)):
                (blocked if outcome == "rejected" else loaded).setdefault(name, []).append(at.replace(tzinfo=None))
    expected = sorted((o, n, len(blocked[o]), min(blocked[o]), max(blocked[o]))
                      for o, n, line in lines if o in blocked and judge(line) not in ("blank", "valid"))
    frame = spark.createDataFrame(requests, "request_id long, requested_at timestamp, body string")
    landed = [spark.read.parquet(os.path.join(data_dir, sample, f"{name}.parquet")) for name in ("landing_objects", "landing_lines")]
    got = ingest.blocking_lines(frame, *landed).collect()
    assert sorted((r.object_name, r.line_number, r.blocked_requests, r.first_blocked_at, r.last_blocked_at) for r in got) == expected
    assert expected and all(r.reason for r in got)
    # The same replay tells which loads took an object in.
    actions = {}
    for name, (_, _, valid, invalid) in stats(lines).items():
        loads = loaded.get(name, [])
        action = "none" if not valid + invalid else "mend" if invalid else "load" if not loads else "remove_repeats" if len(loads) > 1 else "none"
        actions[name] = len(loads), min(loads, default=None), valid, invalid, action
    assert {r.object_name: tuple(r)[1:] for r in ingest.reconciled_loads(frame, *landed).collect()} == actions


def write_landing(tmp_path, data_dir, sample):
    """Lay the landed lines out as files under a scratch landing folder."""
    root = tmp_path / "landing"
    by_obj = {}
    for o, n, line in table(data_dir, sample, "landing_lines"):
        by_obj.setdefault(o, {})[n] = line
    for name, _, _ in table(data_dir, sample, "landing_objects"):
        lines = by_obj.get(name, {})
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "".join(lines[i] + "\n" for i in sorted(lines))
        path.write_bytes(text.encode("utf-8"))
    return root


def test_files_round_trip_to_lines(spark, data_dir, tmp_path):
    root = write_landing(tmp_path, data_dir, "odd")
    (root / "_tmp" / "nested").mkdir(parents=True, exist_ok=True)
    (root / "_tmp" / "nested" / "x.json").write_text("{}\n\n{}")
    (root / "_tmp" / "empty.json").write_text("")
    expected = [tuple(r) for r in table(data_dir, "odd", "landing_lines")]
    expected = sorted([*expected, *(("_tmp/nested/x.json", i + 1, line) for i, line in enumerate(["{}", "", "{}"]))])
    # Small blocks make several tasks share a file.
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert sorted(tuple(r) for r in read_landed_files(spark, str(root)).collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    sizes = {r.object_name: r.byte_size for r in landed_objects(spark, str(root)).collect()}
    assert sizes == {str(path.relative_to(root)): path.stat().st_size for path in root.rglob("*") if path.is_file()}


def test_reconciling_judges_every_line_once(spark, tmp_path):
    """The report reads the verdicts that the repair stored, not the landed lines again; odd rows count as before."""
    at = datetime(2026, 3, 1, 12)
    # Made up for this test: a line that landed twice, a blank one, broken text, an object without lines and a request without a body.
    rows = {
        "landing_objects": ([(name, at, 1) for name in ("2026-03-01/a", "2026-03-01/b", "2026-03-02/c")], "object_name string, landed_at timestamp, byte_size long"),
        "landing_lines": ([("2026-03-01/a", 1, '{"event":"update"}')] * 2 + [("2026-03-01/a", 2, " "), ("2026-03-01/b", 1, "{oops"), ("2026-03-01/b", 2, None)],
                          "object_name string, line_number int, line string"),
        "ingest_requests": ([(1, at, None), (2, at, '{"filter_date": "2026-03-01/a"}')], "request_id long, requested_at timestamp, body string"),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.reconcile_landing_loads(spark, str(tmp_path))
    assert not [path for path in found.inputFiles() if "landing_lines.parquet" in path]
    assert sorted(map(tuple, found.collect())) == [
        ("2026-03-01/a", 1, at, 2, 0, "none"), ("2026-03-01/b", 0, None, 0, 2, "mend"), ("2026-03-02/c", 0, None, 0, 0, "none")]
    assert [r.event for r in spark.table("bronze.api_events").collect()] == ["update"]
