"""Sessions, retention and turning points on hand-worked rows and against all possible cuts."""

from __future__ import annotations

import numpy as np
import pytest

from trendforge.operators.sessions import work_sessions
from trendforge.operators.trends import developer_retention


def test_sessions_end_at_a_pause_of_two_hours(spark):
    times = [
        ("me", "2026-01-01 22:30:00"), ("me", "2026-01-02 00:29:59"), ("me", "2026-01-02 00:29:59"),
        ("me", "2026-01-02 02:29:59"), ("Me", "2026-01-01 23:00:00"), ("me", "2026-01-05 12:00:00"),
    ]
    events = spark.createDataFrame(times, "login string, at string").selectExpr("login", "timestamp(at) AS created_at")
    found = work_sessions(events).selectExpr("login", "string(session_start)", "string(session_end)", "events")
    assert sorted(map(tuple, found.collect())) == [
        ("Me", "2026-01-01 23:00:00", "2026-01-01 23:00:00", 1),
        ("me", "2026-01-01 22:30:00", "2026-01-02 00:29:59", 3),
        ("me", "2026-01-02 02:29:59", "2026-01-02 02:29:59", 1),
        ("me", "2026-01-05 12:00:00", "2026-01-05 12:00:00", 1),
    ]


def test_retention_counts_pauses_and_returns(spark):
    rows = [("a", "Go", 2020), ("a", "Go", 2022), ("b", "Go", 2020), ("b", "Go", 2020), ("b", "C", 2021), (None, "C", 2023)]
    events = spark.createDataFrame(rows, "actor_login string, language string, event_year int")
    assert sorted(map(tuple, developer_retention(events).collect())) == [
        ("C", 2021, 2021, 1, 1.0), ("C", 2021, 2022, 0, 0.0), ("C", 2021, 2023, 0, 0.0),
        ("Go", 2020, 2020, 2, 1.0), ("Go", 2020, 2021, 0, 0.0), ("Go", 2020, 2022, 1, 0.5), ("Go", 2020, 2023, 0, 0.0),
    ]


def _line_error(x, y) -> float:
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())
