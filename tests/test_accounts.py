"""Account profiles against a plain-Python computation over the same rows.

The odd tables hold null and empty languages, null descriptions and topics,
null event types, accounts without repositories or events, and accounts
with more than a page of either. The Python side sorts and counts the rows
of each account directly, so it shares no code with the Spark job.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root
from trendforge.operators import accounts as acc
from trendforge.sources.events import read_table


def _tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    return [read_table(spark, data_dir, n) for n in ("accounts", "account_repos", "account_events")]


def _most_common(counter: Counter) -> str | None:
    if not counter:
        return None
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def _expected_profiles(accounts, repos, events, page=100, k=10):
    by_owner = defaultdict(list)
    for r in repos:
        by_owner[r.owner_login].append(r)
    by_login = defaultdict(list)
    for e in events:
        by_login[e.login].append(e)
    out = {}
    for a in accounts:
        mine = sorted(by_owner[a.login], key=lambda r: (-r.stargazers_count, r.full_name, r.repo_id))[:page]
        evs = sorted(by_login[a.login], key=lambda e: (-e.created_at.timestamp(), e.event_id))[:page]
        named = Counter(r.language for r in mine if r.language not in (None, ""))
        types = Counter(e.type if e.type is not None else "" for e in evs)
        type_rank = sorted(types.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        lang_rank = sorted(named.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        top = [
            (
                r.full_name,
                r.language if r.language is not None else "N/A",
                r.stargazers_count,
                r.forks_count,
                (r.description or "")[:100],
                tuple((r.topics or [])[:5]),
            )
            for r in mine[:k]
        ]
        out[a.login] = (
            sum(r.stargazers_count for r in mine),
            sum(r.forks_count for r in mine),
            _most_common(named) or "N/A",
            type_rank[0][0] if type_rank else "N/A",
            len(named),
            top,
            lang_rank,
            type_rank,
        )
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profiles_match_brute_force(spark, folder):
    accounts, repos, events = _tables(spark, folder)
    expected = _expected_profiles(accounts.collect(), repos.collect(), events.collect())
    got = {}
    for p in acc.account_profiles(accounts, repos, events).collect():
        got[p.username] = (
            p.total_stars,
            p.total_forks,
            p.favorite_language,
            p.primary_activity,
            p.languages_used,
            [(t.name, t.language, t.stars, t.forks, t.description, tuple(t.topics)) for t in p.top_repos],
            [(x.language, x["count"]) for x in p.language_breakdown],
            [(x.event_type, x["count"]) for x in p.activity_breakdown],
        )
    assert got.keys() == expected.keys()
    mismatched = [login for login in expected if got[login] != expected[login]]
    assert not mismatched, f"{len(mismatched)} profiles differ, e.g. {mismatched[0]}"


def test_accounts_without_repos_or_events_get_defaults(spark):
    accounts, repos, events = _tables(spark, "sf0.01")
    lonely = accounts.join(repos.select("owner_login").withColumnRenamed("owner_login", "login"), "login", "left_anti")
    lonely = lonely.join(events.select("login"), "login", "left_anti")
    profiles = acc.account_profiles(lonely, repos, events).collect()
    assert profiles, "the tables should hold accounts without repositories or events"
    for p in profiles:
        assert (p.total_stars, p.total_forks, p.favorite_language, p.primary_activity, p.languages_used) == (
            0,
            0,
            "N/A",
            "N/A",
            0,
        )
        assert p.top_repos == [] and p.language_breakdown == [] and p.activity_breakdown == []


def test_profiles_for_logins_match_exactly(spark):
    accounts, repos, events = _tables(spark, "sf0.01")
    wanted = ["release-bot", "no-such-account", "RELEASE-BOT", "release-bot"]
    some = acc.account_profiles(accounts, repos, events, logins=wanted).collect()
    every = {p.username: p for p in acc.account_profiles(accounts, repos, events).collect()}
    assert [p.username for p in some] == ["release-bot"]
    assert some[0] == every["release-bot"]


def test_caps_keep_one_page_in_order(spark):
    _, repos, events = _tables(spark, "sf0.01")
    capped = acc.cap_account_repos(repos, n=100)
    per_owner = capped.groupBy("owner_login").count().agg({"count": "max"}).collect()[0][0]
    assert per_owner == 100
    biggest = repos.groupBy("owner_login").count().orderBy("count", ascending=False).first()
    assert biggest["count"] > 100
    kept = capped.filter(capped.owner_login == biggest["owner_login"]).orderBy("position").collect()
    assert [r.position for r in kept] == list(range(1, 101))
    stars = [r.stargazers_count for r in kept]
    assert stars == sorted(stars, reverse=True)
    capped_events = acc.cap_account_events(events, n=50)
    assert capped_events.groupBy("login").count().agg({"count": "max"}).collect()[0][0] == 50


def test_activity_labels_drop_first_event_only(spark):
    rows = [(1, "u", "PushEvent", None), (2, "u", "EventEvent", None), (3, "u", None, None)]
    events = spark.createDataFrame(rows, "event_id bigint, login string, type string, created_at timestamp")
    labels = {r.event_type: r.label for r in acc.activity_breakdown(events).collect()}
    assert labels == {"PushEvent": "Push", "EventEvent": "Event", "": ""}
