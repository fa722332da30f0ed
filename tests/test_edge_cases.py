"""The analyses on a twelve-row log built here, with results worked out by hand.

The rows exercise every cleaning rule (null language, null repository, years
outside the range, null and junk times), mixed-case and empty topic tags, a
null event type and ties in every top-k and mode.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendforge.operators import cleaning as cl
from trendforge.operators import trends as tr
from trendforge.schema import ACTIVITY_LOG_SCHEMA

# (id, type, actor, repo, language, stars, forks, topics, created_at)
ROWS = [
    ("1", "PushEvent", "u1", "a/x", "Go", 10, 2, ["CLI", "api"], "2015-01-01T00:00:00Z"),
    ("2", "WatchEvent", "u1", "a/x", "Go", 30, 1, ["cli"], "2016-06-01T12:00:00Z"),
    ("3", "PushEvent", "u2", "a/x", "Rust", 5, 0, [], "2016-06-02T12:00:00Z"),
    ("4", "PushEvent", "u2", "b/y", "Go", 30, 9, ["", None, "api"], "2016-12-31T23:59:59Z"),
    ("5", "ForkEvent", "u1", "b/z", "Rust", 0, 0, None, "2018-03-01T12:00:00Z"),
    ("6", None, "u3", "c/w", "Rust", 7, 1, ["API", "api"], "2018-04-01T12:00:00Z"),
    ("7", "PushEvent", "u1", "d/q", None, 99, 9, ["api"], "2018-05-01T12:00:00Z"),
    ("8", "PushEvent", "u1", None, "Go", 99, 9, ["api"], "2018-05-01T12:00:00Z"),
    ("9", "PushEvent", "u1", "a/x", "Go", 99, 9, ["api"], "2014-12-31T23:59:59Z"),
    ("10", "PushEvent", "u1", "a/x", "Go", 99, 9, ["api"], "2027-01-01T00:00:00Z"),
    ("11", "PushEvent", "u1", "a/x", "Go", 99, 9, ["api"], None),
    ("12", "PushEvent", "u1", "a/x", "Go", 99, 9, ["api"], "junk"),
]


def _log(spark, rows):
    records = []
    for rid, typ, actor, repo, lang, stars, forks, topics, created in rows:
        repo_struct = (None, repo, None, None, lang, stars, forks, None, topics, None, None, None, None, None)
        records.append((rid, typ, (None, actor, None), repo_struct, None, True, created, None, "f.json.gz"))
    return spark.createDataFrame(records, ACTIVITY_LOG_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    return cl.clean_events(cl.flatten_events(_log(spark, ROWS)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_audit(spark):
    audit = cl.cleaning_audit(cl.flatten_events(_log(spark, ROWS)))
    assert _rows(audit) == [(12, 6, 6, 50.0)]


def test_language_popularity(clean):
    assert _rows(tr.language_popularity(clean)) == [
        (2015, "Go", 1, 1),
        (2016, "Go", 2, 1),
        (2016, "Rust", 1, 2),
        (2018, "Rust", 2, 1),
    ]


def test_top_repos_by_stars_orders_ties_by_key(clean):
    rows = [tuple(r) for r in tr.top_repos_by_stars(clean).collect()]
    assert rows == [
        ("a/x", "Go", 30, 2, 2),
        ("b/y", "Go", 30, 9, 1),
        ("c/w", "Rust", 7, 1, 1),
        ("a/x", "Rust", 5, 0, 1),
        ("b/z", "Rust", 0, 0, 1),
    ]


def test_topic_trends_lower_cases_and_counts_mentions(clean):
    assert _rows(tr.topic_trends(clean)) == [
        (2015, "api", 1, 1),
        (2015, "cli", 1, 1),
        (2016, "api", 1, 1),
        (2016, "cli", 1, 1),
        (2018, "api", 2, 1),
    ]


def test_topic_totals_keep_case(clean):
    assert _rows(tr.topic_totals(clean)) == [("API", 1), ("CLI", 1), ("api", 3), ("cli", 1)]


def test_yoy_growth(clean):
    assert _rows(tr.yoy_growth(clean)) == [(2016, "Go", 2, 1, 100.0, 1), (2018, "Rust", 2, 1, 100.0, 1)]


def test_yoy_growth_first_year_variants(clean):
    kept_null = _rows(tr.yoy_growth(clean, first_year="null"))
    assert (2015, "Go", 1, None, None, None) in kept_null and len(kept_null) == 4
    kept_zero = _rows(tr.yoy_growth(clean, first_year="zero"))
    assert (2016, "Rust", 1, None, 0.0, None) in kept_zero


def test_star_distribution(clean):
    expected = [("Go", 2, 30.0, 30, 30, 60, 0.0), ("Rust", 3, 4.0, 5, 7, 12, 3.61)]
    assert _rows(tr.star_distribution(clean)) == expected
    assert _rows(tr.star_distribution(clean, exact_median=True)) == expected


def test_activity_index_counts_null_types_as_zero(clean):
    rows = [tuple(r) for r in tr.activity_index(clean).collect()]
    assert rows == [
        ("a/x", "Go", 2, 2, 2, 30, 8),
        ("a/x", "Rust", 1, 1, 1, 5, 1),
        ("b/y", "Go", 1, 1, 1, 30, 1),
        ("b/z", "Rust", 1, 1, 1, 0, 1),
        ("c/w", "Rust", 1, 0, 1, 7, 0),
    ]


def test_ecosystem_health(clean):
    assert _rows(tr.ecosystem_health(clean)) == [
        ("Go", 2, 60, 11, 2.5, 3, 30.0, 5.5, 93.33),
        ("Rust", 3, 12, 1, 1.0, 3, 4.0, 0.33, 53.82),
    ]


def test_user_profiles_break_mode_ties_to_smallest(clean):
    rows = [tuple(r) for r in tr.user_profiles(clean).collect()]
    assert rows == [
        ("u1", 3, 2, 2, 3, 30, "Go", "ForkEvent"),
        ("u2", 2, 2, 2, 1, 30, "Go", "PushEvent"),
        ("u3", 1, 1, 1, 1, 7, "Rust", "Unknown"),
    ]


def test_user_activity_cut_and_null_login(spark):
    rows = ROWS[:6] + [("13", "PushEvent", None, "a/x", "Go", 1, 1, None, "2019-01-01T00:00:00Z")] * 4
    clean = cl.clean_events(cl.flatten_events(_log(spark, rows)))
    top = [tuple(r) for r in tr.user_activity(clean, k=2).collect()]
    assert top[0] == (None, 4, 1, 1, 1, 1)
    assert top[1][0] == "u1"


def test_weighted_repo_score_counts_missing_as_zero(spark):
    flat = cl.flatten_events(_log(spark, ROWS), extra={"open_issues": "repo.open_issues"})
    scored = {(r.repo_name, r.language): r.score for r in tr.weighted_repo_score(cl.clean_events(flat)).collect()}
    assert scored[("b/y", "Go")] == pytest.approx(0.4 * 30 + 0.3 * 9)


def test_empty_log(spark):
    flat = cl.flatten_events(spark.createDataFrame([], ACTIVITY_LOG_SCHEMA))
    assert _rows(cl.cleaning_audit(flat)) == [(0, 0, 0, 0.0)]
    clean = cl.clean_events(flat)
    assert tr.language_popularity(clean).count() == 0
    assert tr.ecosystem_health(clean).count() == 0
    assert tr.user_profiles(clean).count() == 0


def test_event_time_forms(spark):
    texts = [
        ("2015-01-01 00:30:00", 1420072200),
        ("2015-01-01T01:00:00+02:00", 1420066800),
        ("2020-08-17T05:58:33.020Z", 1597643913),
        ("2020-02-30T00:00:00Z", None),
        ("2021-04-03T24:00:00Z", None),
        ("1633095390", None),
        ("", None),
        ("not-a-date", None),
    ]
    rows = [(str(i), None, None, None, None, True, t, None, "f") for i, (t, _) in enumerate(texts)]
    flat = cl.flatten_events(spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA))
    got = {r.event_id: r.s for r in flat.select("event_id", F.unix_seconds("created_at").alias("s")).collect()}
    assert [got[str(i)] for i in range(len(texts))] == [s for _, s in texts]
    years = {r.event_id: r.event_year for r in flat.collect()}
    assert years["1"] == 2014


def test_exact_ratio_rounding(spark):
    from trendforge.functions.rounding import round_ratio

    # (numerator, denominator, scale, expected)
    cases = [
        (1, 8, 2, 0.13),
        (-1, 8, 2, -0.13),
        (2, 3, 2, 0.67),
        (1, -8, 2, -0.13),
        (5, 0, 2, None),
        (0, 7, 1, 0.0),
        (1005, 1000, 2, 1.01),
        (-25, 10, 0, -3.0),
    ]
    df = spark.range(1)
    columns = [round_ratio(F.lit(n), F.lit(d), s).alias(f"c{i}") for i, (n, d, s, _) in enumerate(cases)]
    got = df.select(*columns).first()
    assert list(got) == [e for _, _, _, e in cases]


def test_compact_number_labels(spark):
    from trendforge.functions.labels import compact_number

    values = [None, 0, 999, 1000, 1049, 1050, 999_999, 1_000_000, 1_250_000, 12_345_678]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    labels = [r.label for r in df.select(compact_number(F.col("x")).alias("label")).collect()]
    assert labels == [None, "0", "999", "1.0K", "1.0K", "1.1K", "1000.0K", "1.0M", "1.3M", "12.3M"]


def test_single_repo_language_and_zero_forks(spark):
    rows = [
        ("1", "PushEvent", "u1", "a/x", "Go", 10, 0, ["a"], "2020-01-01T00:00:00Z"),
        ("2", "PushEvent", "u1", "a/y", "Go", 20, 0, ["a", "b"], "2020-01-02T00:00:00Z"),
        ("3", "PushEvent", "u2", "b/x", "Zig", 5, 0, [], "2020-01-03T00:00:00Z"),
    ]
    clean = cl.clean_events(cl.flatten_events(_log(spark, rows)))
    dist = {r.language: r for r in tr.star_distribution(clean).collect()}
    assert dist["Zig"].stddev_stars is None and dist["Zig"].median_stars == 5
    health = {r.language: r.health_score for r in tr.ecosystem_health(clean).collect()}
    assert health["Go"] == 80.0 and 0.0 <= health["Zig"] <= 80.0


def test_topic_trends_lower_cases_letter_by_letter(spark):
    # Made-up tags in several scripts, including a Greek word ending in sigma.
    tags = ["Ärger", "ärger", "ΟΔΟΣ", "οδος", "İstanbul", "Straße", "ÉCOLE", "école", "ǅ"]
    events = spark.createDataFrame([(2020, tags)], "event_year int, topics array<string>")
    got = {r.topic: r["count"] for r in tr.topic_trends(events).collect()}
    expected = {}
    for t in tags:
        lowered = "".join(letter.lower() for letter in t)
        expected[lowered] = expected.get(lowered, 0) + 1
    assert got == expected and got["οδοσ"] == 1
