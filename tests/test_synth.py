"""Seeded draws: independent of partitioning, faithful to the weights, exact where stated."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trendforge.sources.events import read_table

N = 20000


def _keys(spark, n=N, partitions=4):
    return spark.range(n, numPartitions=partitions).select(F.format_string("k%d", "id").alias("key"))


def _weights(spark, rows):
    return spark.createDataFrame(rows, "category string, weight double")


def test_repo_metrics_follow_tiers(spark):
    from trendforge.plans import jobs

    data_dir = os.path.join(data_root(), "sf0.1")
    drawn = jobs.repo_metrics_draw(spark, data_dir)
    again = jobs.repo_metrics_draw(spark, data_dir).repartition(7)
    assert sorted(drawn.collect()) == sorted(again.collect())
    tiers = read_table(spark, data_dir, "star_tiers").collect()
    total = sum(t.weight for t in tiers)
    rows = drawn.collect()
    n = len(rows)
    for t in tiers:
        inside = [r for r in rows if t.lo <= r.stars <= t.hi]
        p = t.weight / total
        assert abs(len(inside) / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n
    for r in rows:
        assert r.forks >= 0 and r.size_kb >= 10 and 0 <= r.open_issues <= max(1, r.stars // 10)


def _pools_by_key(spark, data_dir):
    pools = {}
    for r in read_table(spark, data_dir, "topic_pools").collect():
        pools.setdefault((r.pool_kind, r.pool_key), set()).add(r.topic)
    return pools


def test_topics_draw_keeps_tags_in_their_pools(spark):
    from trendforge.plans import jobs

    data_dir = os.path.join(data_root(), "sf0.1")
    drawn = jobs.topics_draw(spark, data_dir)
    again = jobs.topics_draw(spark, data_dir).repartition(7)
    rows = drawn.collect()
    assert sorted(rows) == sorted(again.collect())
    assert len(rows) == read_table(spark, data_dir, "account_repos").count()

    pools = _pools_by_key(spark, data_dir)
    generic = pools[("generic", None)]
    for r in rows:
        allowed = generic | pools.get(("language", r.language), set()) | pools.get(("year", str(r.year)), set())
        assert len(r.topics) == len(set(r.topics)) <= 7
        assert set(r.topics) <= allowed, (r.repo_id, r.topics)

    # About 30% of repositories draw no tag at all.
    n = len(rows)
    empty = sum(1 for r in rows if not r.topics) / n
    assert abs(empty - 0.30) <= 4 * math.sqrt(0.3 * 0.7 / n)

    # Years follow the preset year weights.
    years = {
        int(w.category): w.weight
        for w in read_table(spark, data_dir, "category_weights").filter("dimension = 'year'").collect()
    }
    total = sum(years.values())
    counts = Counter(r.year for r in rows)
    assert set(counts) <= set(years)
    for year, w in years.items():
        p = w / total
        assert abs(counts[year] / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n
