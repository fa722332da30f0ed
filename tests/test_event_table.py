"""Upkeep of the stored event table, and the report made from it, over archives written here."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.conftest import data_root
from tests.test_streaming import _archives, _land
from trendforge.operators import cleaning as cl
from trendforge.plans import table_report, table_upkeep, trend_report
from trendforge.sources import event_table
from trendforge.sources.events import read_events
from trendforge.streaming import ingest


@pytest.fixture
def stored(spark, scratch_dir):
    """The folders of landed archives, table and checkpoint, every archive taken on its own."""
    folders = [os.path.join(scratch_dir, name) for name in ("landing", "events", "checkpoint")]
    os.makedirs(folders[0])
    for name, lines in _archives():
        _land(folders[0], name, lines)
    ingest.ingest_landed_files(spark, *folders, files_per_trigger=1)
    return folders


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_compaction_keeps_every_row_and_the_ingest(spark, stored):
    _, table, _ = stored
    before = _rows(event_table.read_event_table(spark, table))
    again = ingest.ingest_landed_files(spark, *stored)
    assert _rows(again) == before
    # One more archive, so that 2020 has two parts.
    _land(stored[0], "2024-05-03-0.json.gz", _archives()[0][1])
    before = _rows(ingest.ingest_landed_files(spark, *stored))
    found = {row.event_year: row[1:] for row in table_upkeep.compact_event_table(spark, table).collect()}
    assert found == {2019: (3, 1, 1), 2020: (12, 2, 1), 2021: (4, 1, 1)}
    assert _rows(event_table.read_event_table(spark, table)) == before
    assert {tuple(row)[2:] for row in table_upkeep.compact_event_table(spark, table).collect()} == {(1, 1)}
    assert _rows(ingest.ingest_landed_files(spark, *stored)) == before


def test_files_apart_are_those_of_files_taken_alone(spark, stored, scratch_dir):
    landing, table, _ = stored
    together = os.path.join(scratch_dir, "together")
    _land(landing, "2024-05-03-0.json.gz", _archives()[0][1])
    ingest.ingest_landed_files(spark, *stored, files_per_trigger=1)
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    taken = ingest.ingest_landed_files(spark, landing, together, os.path.join(scratch_dir, "once"), apart=True)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
    assert event_table.table_state(spark, together).version == 1
    assert _rows(taken) == _rows(event_table.read_event_table(spark, table))
    alone, apart = (table_upkeep.compact_event_table(spark, path).collect() for path in (table, together))
    assert sorted(alone) == sorted(apart) == [(2019, 3, 1, 1), (2020, 12, 2, 1), (2021, 4, 1, 1)]


def test_stop_before_the_switch_changes_nothing(spark, stored, monkeypatch):
    _, table, _ = stored
    _land(stored[0], "2024-05-03-0.json.gz", _archives()[0][1])
    before = _rows(ingest.ingest_landed_files(spark, *stored))

    def stop(*args, **changes):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(table_upkeep, "commit_state", stop)
        with pytest.raises(KeyboardInterrupt):
            table_upkeep.compact_event_table(spark, table)
        assert _rows(event_table.read_event_table(spark, table)) == before
    assert all(row.files_after == 1 for row in table_upkeep.compact_event_table(spark, table).collect())
    assert _rows(event_table.read_event_table(spark, table)) == before


def test_batch_repeated_after_a_stop_is_taken_once(spark, stored):
    landing, table, checkpoint = stored
    before = _rows(event_table.read_event_table(spark, table))
    # The table took the last batch in, but the stream stopped before it noted so.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    assert _rows(ingest.ingest_landed_files(spark, *stored)) == before
    assert event_table.table_state(spark, table).raw_lines == 16


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ({"a": (3, 30), "b": (1, 20)}, (["a", "b"], 1)),
        ({"a": (1, 90)}, ([], 0)),
        ({"a": (10, 900), "b": (5, 20)}, (["b"], 1)),
        ({"a": (10, 900), "b": (5, 120), "c": (4, 30)}, (["b", "c"], 2)),
        ({"a": (2, 190), "b": (1, 10)}, ([], 0)),
    ],
)
def test_parts_that_are_merged(sizes, expected):
    assert table_upkeep._mergeable(sizes, file_bytes=100) == expected


def test_one_delivery_of_each_event_stays(spark, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    columns = "event_id string, stars bigint, event_year int, source_file string"
    rows = [
        ("1", 10, 2020, "late"), ("1", 11, 2021, "early"), ("1", 12, 2020, "unlisted"),
        ("2", 20, 2020, "b"), ("2", 21, 2020, "a"), ("3", 30, 2019, "late"),
        (None, 40, 2020, "a"), (None, 40, 2020, "a"), ("4", 50, 2021, "a"), ("4", 50, 2021, "a"),
    ]
    given = spark.createDataFrame(rows, columns).selectExpr(
        "event_id", "'PushEvent' AS event_type", "'me' AS actor_login", "'me/it' AS repo_name", "'Go' AS language",
        "stars", "0L AS forks", "array('x') AS topics", "timestamp '2020-01-01' AS created_at", "event_year",
        "source_file",
    )
    state = event_table.table_state(spark, table)
    event_table.commit_state(spark, table, state, parts=event_table.write_part(given, table))
    listing = [("late", 9), ("early", 1), ("a", 5), ("b", 5)]
    archives = spark.createDataFrame(listing, "file_name string, n int").selectExpr(
        "file_name", "timestamp_seconds(n) AS landed_at"
    )
    for _ in range(2):
        kept = table_upkeep.deduplicate_event_table(spark, table, archives)
        assert sorted((row.stars, row.event_year) for row in kept.collect()) == [
            (11, 2021), (21, 2020), (30, 2019), (40, 2020), (40, 2020), (50, 2021)
        ]
    assert event_table.table_state(spark, table).version == 2


@pytest.mark.parametrize("sent_rows, moved", [(2_000_000, False), (0, True)])
def test_events_move_only_if_many_are_repeated(spark, stored, monkeypatch, sent_rows, moved):
    plans, write_part = [], table_upkeep.write_part

    def write(events, table):
        plans.append(events._jdf.queryExecution().optimizedPlan().toString())
        return write_part(events, table)

    monkeypatch.setattr(table_upkeep, "write_part", write)
    monkeypatch.setattr(table_upkeep, "_SENT_ROWS", sent_rows)
    before = event_table.read_event_table(spark, stored[1]).collect()
    archives = spark.createDataFrame([], "file_name string, landed_at timestamp")
    kept = table_upkeep.deduplicate_event_table(spark, stored[1], archives)
    # The first archive holds one line twice.
    assert _rows(kept) == Counter(set(map(str, before))) and kept.count() == len(before) - 1
    assert ["RebalancePartitions" in plan for plan in plans] == [moved]


def test_report_equals_that_of_the_raw_log(spark, scratch_dir):
    log = read_events(spark, os.path.join(data_root(), "sf0.001", "activity_log.parquet"), fmt="parquet")
    table, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "results")
    clean = cl.clean_events(cl.flatten_events(log))
    state = event_table.table_state(spark, table)
    event_table.commit_state(spark, table, state, parts=event_table.write_part(clean, table), raw_lines=log.count())
    records = table_report.run_table_report(spark, table, out).collect()
    raw = trend_report.analyses(clean, cl.repo_rollup(clean, activity=True))
    raw["cleaning_audit"] = lambda: cl.cleaning_audit(cl.flatten_events(log))
    for name, build in raw.items():
        expected = build()
        stored = spark.read.json(os.path.join(out, name))
        own = sorted((r for r in records if r.result_name == name), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        keys, label, value = table_report.RANKING[name]
        if name != "star_distribution":  # its median is approximate
            assert _rows(stored.select(*sorted(expected.columns))) == _rows(expected.select(*sorted(expected.columns)))

        def place(row):
            keyed = [(row[k.lstrip("-")] is None, (-1 if k[0] == "-" else 1) * (row[k.lstrip("-")] or 0)) for k in keys]
            ties = [row[name] for name in (label, "language") if name in expected.columns]
            return keyed, [(tie is None, tie or "") for tie in ties]

        ranked = sorted(expected.collect(), key=place)
        assert [(r.label, r.value) for r in own] == [(row[label] if label else None, row[value]) for row in ranked]


def test_positions_have_no_gaps_over_many_tasks(spark):
    numbers = spark.range(0, 5000, 1, 13).selectExpr("(id * 7919) % 5000 AS n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = table_report.with_position(numbers, [numbers["n"].desc()])
        assert placed.rdd.getNumPartitions() > 1
        assert all(row.position == 5000 - row.n for row in placed.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


