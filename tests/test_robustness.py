"""Interrupted writes, invalid times and plans that must not look at more than they need."""

from __future__ import annotations

import os

import pytest

from trendforge.functions.timeparse import parse_event_time, utc_year
from trendforge.operators import trends as tr
from trendforge.plans import jobs
from trendforge.sources import archive as ar
from trendforge.sources.results import write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_half_written_result_is_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "result")
    os.makedirs(os.path.join(path, "_temporary", "0"))
    write_table(spark.range(3), path)
    assert spark.read.json(path).count() == 3
    os.remove(os.path.join(path, "_SUCCESS"))
    write_table(spark.range(4), path)
    assert spark.read.json(path).count() == 4


def test_folder_with_other_files_is_refused(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as file:
        file.write("not a result")
    with pytest.raises(ValueError, match="notes.txt"):
        write_table(spark.range(3), scratch_dir)


def test_two_stored_results_stay_readable(spark, sf0001, sf001):
    first = jobs.store_result(spark, sf0001)
    second = jobs.store_result(spark, sf001)
    assert first.count() > 0 and second.count() > 0


def test_time_text_must_end_and_years_stay_whole(spark):
    texts = ["2020-01-01T00:00:00\n", "9999-12-31T23:59:59.999999Z", "1969-12-31T23:59:59Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    years = [r[0] for r in rows.select(utc_year(parse_event_time(rows.t))).collect()]
    assert years == [None, 9999, 1969]


def test_archive_names_reach_the_log_scan_as_a_range(spark, sf001):
    taken = spark.createDataFrame(
        [("2020-01-01-3.json.gz", 5, 0), ("2020-01-02-7.json.gz", 5, 5)],
        "file_name string, size_bytes long, bytes_before long",
    )
    log = spark.read.parquet(f"{sf001}/activity_log.parquet")
    plan = _plan(ar.archive_budget_report(taken, log))
    assert "GreaterThanOrEqual(source_file,2020-01-01-3.json.gz)" in plan
    assert "LeftSemi" in plan


def test_only_top_accounts_are_profiled(spark):
    rows = [("a", "r1", "PushEvent")] * 3 + [(None, "r2", None)] * 2 + [("b", "r3", "ForkEvent")]
    events = spark.createDataFrame(rows, "actor_login string, repo_name string, event_type string").selectExpr(
        "*", "'Go' AS language", "1L AS stars", "2020 AS event_year"
    )
    found = tr.user_profiles(events, k=2)
    assert [(r.username, r.total_events, r.primary_activity) for r in found.collect()] == [
        ("a", 3, "PushEvent"), (None, 2, "Unknown"),
    ]
    assert "LeftSemi" in _plan(found)
