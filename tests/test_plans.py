"""The batch pipelines, the physical plans, and invariants across analyses."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from trendforge.operators import cleaning as cl
from trendforge.operators import trends as tr
from trendforge.plans import dashboard as db
from trendforge.plans import jobs
from trendforge.plans import trend_report as trr
from trendforge.sources.events import read_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def report(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("report"))
    log = read_events(spark, os.path.join(sf001, "activity_log.parquet"), fmt="parquet")
    def run() -> dict:
        summary = trr.run_trend_report(spark, log, f"{base}/out", f"{base}/work")
        return {r.result_name: r.row_count for r in summary.collect()}

    first = run()
    again = run()
    return base, first, again


def test_trend_report_stores_nine_results_with_their_counts(spark, sf001, report):
    base, first, again = report
    assert list(first) == trr.RESULT_NAMES and first == again
    for name in trr.RESULT_NAMES:
        expected = getattr(jobs, name)(spark, sf001).count()
        assert first[name] == expected, name
        stored = spark.read.json(f"{base}/out/{name}")
        assert stored.count() == expected, name


def test_stored_results_equal_the_standalone_queries(spark, sf001, report):
    base = report[0]
    results = db.load_results(spark, f"{base}/out")
    for name in ["language_popularity", "ecosystem_health", "user_profiles", "cleaning_audit"]:
        direct = getattr(jobs, name)(spark, sf001)
        assert sorted(results[name].collect(), key=repr) == sorted(direct.collect(), key=repr), name


def test_dashboard_refresh_from_results_and_from_nothing(spark, report, tmp_path):
    base = report[0]
    refreshed = db.refresh_dashboard(spark, f"{base}/out", str(tmp_path / "r"))
    counts = {r.report_name: r.row_count for r in refreshed.collect()}
    assert list(counts) == db.REPORT_NAMES
    assert counts["report_overview"] == 1 and counts["health_profile"] == 25
    assert counts["stars_leaderboard"] == 50 and counts["latest_year_languages"] == 15
    empty = {
        r.report_name: r.row_count
        for r in db.refresh_dashboard(spark, str(tmp_path / "missing"), str(tmp_path / "e")).collect()
    }
    assert len(empty) == 12
    assert empty["report_overview"] == 1 and sum(v for k, v in empty.items() if k != "report_overview") == 0


QUERIES = [
    "language_popularity",
    "topic_trends",
    "activity_index",
    "user_profiles",
    "account_profiles",
    "star_distribution_exact",
    "weighted_category_draw",
    "language_given_year_draw",
    "synthetic_events",
    "read_archive_budget",
    "health_profile",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_caps_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.cap_account_events(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_take_ordered(spark, sf0001):
    plan = _plan(jobs.top_repos_by_stars(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_requested_logins_reach_the_scans(spark, sf0001):
    plan = _plan(jobs.account_profiles_for_logins(spark, sf0001))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", plan)
    assert sum("In(login" in p for p in pushed) == 2, pushed
    assert sum("In(owner_login" in p for p in pushed) == 1, pushed


def test_activity_index_needs_one_distinct_aggregate(spark, sf0001):
    plan = _plan(jobs.activity_index(spark, sf0001))
    assert "Expand" not in plan


@pytest.mark.parametrize(
    "name", ["report_overview", "language_timeline", "latest_year_languages", "language_share_of_slice"]
)
def test_report_tables_scan_the_log_once(spark, sf0001, name):
    assert _plan(getattr(jobs, name)(spark, sf0001)).count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "name, scans", [("user_profiles", 2), ("user_activity", 2), ("ecosystem_health", 1), ("health_profile", 1)]
)
def test_analyses_scan_the_log_no_more_than_needed(spark, sf0001, name, scans):
    assert _plan(getattr(jobs, name)(spark, sf0001)).count("FileScan parquet") == scans


def test_analyses_agree_with_each_other(spark, sf001):
    flat = cl.flatten_events(read_events(spark, os.path.join(sf001, "activity_log.parquet"), fmt="parquet"))
    clean = cl.clean_events(flat)
    n_clean = clean.count()
    uncut = tr.language_popularity(clean, max_rank=10_000)
    assert uncut.agg(F.sum("event_count")).collect()[0][0] == n_clean
    health = tr.ecosystem_health(clean).collect()
    assert sum(r.total_events for r in health) == n_clean
    assert all(0.0 <= r.health_score <= 100.0 for r in health)
    stars = {r.language: (r.repo_count, r.total_stars) for r in tr.star_distribution(clean).collect()}
    assert stars == {r.language: (r.total_repos, r.total_stars) for r in health}
    repartitioned = tr.language_popularity(clean.repartition(13, "actor_login"))
    assert sorted(repartitioned.collect()) == sorted(tr.language_popularity(clean).collect())
