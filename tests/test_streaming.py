"""Streaming ingest and running aggregates over archive files written here.

Each case lands gzip JSON files one at a time, runs the job, lands more and
runs again: a rerun over the same files must add nothing, and after a stop
the job must resume with neither loss nor repeats.
"""

from __future__ import annotations

import gzip
import json
import os
import time

from trendforge.operators import cleaning as cl
from trendforge.operators import trends as tr
from trendforge.sources.events import read_events
from trendforge.streaming import ingest


def _line(i: int, year: int, language: str | None) -> str:
    return json.dumps(
        {
            "id": str(i),
            "type": "PushEvent",
            "actor": {"login": f"user{i % 5}"},
            "repo": {"name": f"o/r{i % 7}", "language": language, "stars": i, "topics": ["a", "B"]},
            "created_at": f"{year}-03-0{1 + i % 9}T10:00:00Z",
        }
    )


def _land(folder: str, name: str, lines: list[str]) -> None:
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as out:
        for line in lines:
            out.write(line + "\n")
    time.sleep(0.05)


def _archives():
    first = [_line(i, 2020, "Go") for i in range(5)] + [_line(1, 2020, "Go")]
    # A truncated line, made up for the test.
    second = [_line(10 + i, 2021, "Rust") for i in range(4)] + ['{"id": "x", ']
    late = [_line(20 + i, 2019, "Go") for i in range(3)] + [_line(30, 2031, "Go"), _line(31, 2020, None)]
    return [("2024-05-01-0.json.gz", first), ("2024-05-01-1.json.gz", second), ("2024-05-02-3.json.gz", late)]


def _batch_clean(spark, landing):
    return cl.clean_events(cl.flatten_events(read_events(spark, os.path.join(landing, "*.json.gz"))))


def test_ingest_appends_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ck")
    files = _archives()
    _land(landing, *files[0])
    first = ingest.ingest_landed_files(spark, landing, table, checkpoint).count()
    assert first == 6
    for name, lines in files[1:]:
        _land(landing, name, lines)
    final = ingest.ingest_landed_files(spark, landing, table, checkpoint)
    again = ingest.ingest_landed_files(spark, landing, table, checkpoint)
    expected = sorted(map(tuple, _batch_clean(spark, landing).select(*cl.FLAT_COLUMNS).collect()), key=str)
    assert sorted(map(tuple, final.collect()), key=str) == expected
    assert again.count() == len(expected) == 13
    assert sorted(name for name in os.listdir(table) if name[0] != ".")[:3] == ["_SUCCESS", "_state", "event_year=2019"]


def test_running_audit_and_popularity_end_with_batch_answers(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _archives()
    audit_path, pop_path = os.path.join(scratch_dir, "audit"), os.path.join(scratch_dir, "pop")
    ck_a, ck_p = os.path.join(scratch_dir, "ck_a"), os.path.join(scratch_dir, "ck_p")
    empty = ingest.running_cleaning_audit(spark, landing, audit_path, ck_a).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0.0)]
    for name, lines in files:
        _land(landing, name, lines)
        ingest.running_cleaning_audit(spark, landing, audit_path, ck_a)
        ingest.running_language_popularity(spark, landing, pop_path, ck_p)
    audit = ingest.running_cleaning_audit(spark, landing, audit_path, ck_a).collect()
    batch_flat = cl.flatten_events(read_events(spark, os.path.join(landing, "*.json.gz")))
    assert audit == cl.cleaning_audit(batch_flat).collect()
    pop = ingest.running_language_popularity(spark, landing, pop_path, ck_p)
    expected = tr.language_popularity(cl.clean_events(batch_flat))
    assert sorted(pop.collect()) == sorted(expected.collect())
    assert (2019, "Go", 3, 1) in [tuple(r) for r in pop.collect()]
