"""Scans, stored results and budgeted archive reads over small files written here."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from trendforge.operators import cleaning as cl
from trendforge.schema import ARCHIVE_FILES_SCHEMA, RESULT_SCHEMAS
from trendforge.sources import archive as ar
from trendforge.sources.events import read_events
from trendforge.sources.results import read_result, write_table


def _event(i: int, created: str, language: str | None = "Go") -> dict:
    return {
        "id": str(i),
        "type": "PushEvent",
        "actor": {"id": i, "login": f"user{i % 3}", "avatar_url": "a"},
        "repo": {"id": i, "name": f"o/r{i % 4}", "language": language, "stars": i, "forks": 1, "topics": ["t"]},
        "payload": {"action": "x", "size": 1, "distinct_size": 1},
        "public": True,
        "created_at": created,
    }


def _write_archive(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as out:
        for line in lines:
            out.write(line + "\n")
    return path


def test_json_scan_keeps_unparsable_lines_as_null_rows(spark, scratch_dir):
    good = [json.dumps(_event(i, "2020-01-0%dT00:00:00Z" % (i + 1))) for i in range(3)]
    # A truncated line, made up for the test, as a broken archive would hold.
    bad = '{"id": "9", "type": "Pu'
    _write_archive(scratch_dir, "2024-05-01-3.json.gz", good + [bad])
    raw = read_events(spark, os.path.join(scratch_dir, "*.json.gz"))
    rows = raw.collect()
    assert len(rows) == 4
    broken = [r for r in rows if r.corrupt_record is not None]
    assert len(broken) == 1 and broken[0].id is None and broken[0].corrupt_record == bad
    assert {r.source_file for r in rows} == {"2024-05-01-3.json.gz"}
    audit = cl.cleaning_audit(cl.flatten_events(raw)).collect()[0]
    assert (audit.raw_records, audit.clean_records, audit.removed_records) == (4, 3, 1)


def test_results_round_trip_with_explicit_nulls(spark, scratch_dir):
    schema = RESULT_SCHEMAS["language_popularity"]
    rows = [(2020, "Go", 3, 1), (2020, None, 2, 2)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "popularity")
    write_table(df, path)
    write_table(df, path)
    back = read_result(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"language":null' in text


def test_missing_result_reads_as_empty_table(spark, scratch_dir):
    schema = RESULT_SCHEMAS["star_distribution"]
    empty = read_result(spark, os.path.join(scratch_dir, "never-written"), schema)
    assert empty.count() == 0 and empty.schema == schema


def test_absent_fields_read_as_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partial")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as out:
        out.write('{"year": 2021, "language": "Go"}\n')
    row = read_result(spark, path, RESULT_SCHEMAS["language_popularity"]).collect()[0]
    assert (row.year, row.language, row.event_count, row.rank) == (2021, "Go", None, None)


def _listing(spark, files):
    rows = []
    for i, (day, hour, size) in enumerate(files):
        start = dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00+00:00")
        rows.append((i, f"{day}-{hour}.json.gz", start, size, start))
    return spark.createDataFrame(rows, ARCHIVE_FILES_SCHEMA)


def test_budget_walks_days_backwards_and_hours_in_numeric_order(spark):
    listing = _listing(
        spark,
        [
            ("2024-05-02", 10, 100),
            ("2024-05-02", 2, 100),
            ("2024-05-01", 0, 100),
            ("2024-05-01", 23, 100),
            ("2024-04-30", 5, 100),
        ],
    )
    taken = ar.select_archive_files(listing, max_bytes=250).orderBy("bytes_before").collect()
    assert [(r.file_name, r.bytes_before) for r in taken] == [
        ("2024-05-02-2.json.gz", 0),
        ("2024-05-02-10.json.gz", 100),
        ("2024-05-01-0.json.gz", 200),
    ]
    later_start = ar.select_archive_files(listing, start_day="2024-05-01", max_bytes=150).collect()
    assert sorted(r.file_name for r in later_start) == ["2024-05-01-0.json.gz", "2024-05-01-23.json.gz"]


def test_budgeted_read_opens_only_taken_files(spark, scratch_dir):
    for hour, n in [(2, 3), (10, 2), (7, 4)]:
        lines = [json.dumps(_event(hour * 10 + i, "2024-05-02T0%d:00:00Z" % (i % 9))) for i in range(n)]
        _write_archive(scratch_dir, f"2024-05-02-{hour}.json.gz", lines)
    first = os.path.getsize(os.path.join(scratch_dir, "2024-05-02-2.json.gz"))
    events = ar.read_hourly_archive(spark, scratch_dir, max_bytes=first + 1)
    assert sorted(r.source_file for r in events.select("source_file").distinct().collect()) == [
        "2024-05-02-2.json.gz",
        "2024-05-02-7.json.gz",
    ]
    assert events.count() == 7


def test_budget_report_counts_lines_and_empty_files(spark):
    listing = _listing(spark, [("2024-05-02", 1, 10), ("2024-05-02", 2, 20), ("2024-05-01", 3, 30)])
    log = spark.createDataFrame([("2024-05-02-1.json.gz",)] * 3 + [("2024-05-01-3.json.gz",)], "source_file string")
    taken = ar.select_archive_files(listing, max_bytes=25)
    report = {r.file_name: (r.bytes_before, r.lines) for r in ar.archive_budget_report(taken, log).collect()}
    assert report == {"2024-05-02-1.json.gz": (0, 3), "2024-05-02-2.json.gz": (10, 0)}


def test_flatten_reads_only_needed_nested_fields(spark, sf001):
    log = read_events(spark, os.path.join(sf001, "activity_log.parquet"), fmt="parquet")
    narrow = cl.clean_events(cl.flatten_events(log)).select("language", F.col("event_year"))
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "payload" not in plan


def test_write_refuses_folders_it_did_not_write(spark, scratch_dir):
    keep = os.path.join(scratch_dir, "notes")
    os.makedirs(keep)
    with open(os.path.join(keep, "todo.txt"), "w") as out:
        out.write("keep me\n")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        write_table(df, keep)
    assert os.listdir(keep) == ["todo.txt"]


def test_reads_an_indented_json_array_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "array")
    os.makedirs(path)
    rows = [{"year": 2020, "language": "Go", "event_count": 5, "rank": 1}, {"year": 2020, "language": "C", "rank": 2}]
    with open(os.path.join(path, "result.json"), "w") as out:
        json.dump(rows, out, indent=2)
    back = read_result(spark, path, RESULT_SCHEMAS["language_popularity"], multiline=True).collect()
    assert sorted(tuple(r) for r in back) == [(2020, "C", None, 2), (2020, "Go", 5, 1)]


def test_inferred_scan_still_flattens(spark, scratch_dir):
    lines = [json.dumps(_event(i, "2021-03-0%dT10:00:00Z" % (i + 1))) for i in range(4)]
    _write_archive(scratch_dir, "2024-06-01-5.json.gz", lines)
    raw = read_events(spark, os.path.join(scratch_dir, "*.json.gz"), schema=None)
    assert "corrupt_record" in raw.columns and "source_file" in raw.columns
    clean = cl.clean_events(cl.flatten_events(raw))
    assert clean.count() == 4
    assert {r.event_year for r in clean.select("event_year").collect()} == {2021}
