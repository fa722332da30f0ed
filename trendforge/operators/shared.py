"""DataFrame-level building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendforge.functions.rounding import round_ratio

# A side is broadcast only when a count shows it is at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    position: str = "position",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them from 1.

    Filtering ``row_number`` against a literal lets Catalyst plan a
    ``WindowGroupLimit`` before the shuffle, so each map task ships at most
    ``n`` rows per group: a group holding a third of the table costs no more
    than any other. ``n=None`` numbers every row and keeps all of them.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    numbered = df.withColumn(position, F.row_number().over(w))
    if n is None:
        return numbered
    return numbered.filter(F.col(position) <= F.lit(n))


def dense_rank_cut(
    df: DataFrame, by: Sequence[str], metric: str, max_rank: int, rank: str = "rank"
) -> DataFrame:
    """Dense-rank rows within each group by ``metric`` descending; keep ranks <= ``max_rank``.

    Ties share a rank and are all kept. No tie-breaker is added to the order,
    because a dense rank depends only on the metric.
    """
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc())
    return df.withColumn(rank, F.dense_rank().over(w)).filter(F.col(rank) <= F.lit(max_rank))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Global top-k: sort and limit kept adjacent so Spark plans ``TakeOrderedAndProject``."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number the rows of an already limited result from 1 in ``order``.

    The window has no partition, so use it only on a bounded result such as
    the output of ``top_k``.
    """
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``limit`` rows.

    Beyond the limit the frame is returned unchanged and Spark plans a
    shuffle join. The count is one small action on a side that is expected to
    be a dimension or preset table.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def exact_lower_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact lower median of ``value`` per ``group``: the value at ascending position ceil(n/2).

    Equal values are counted before the shuffle, so the running sum that finds
    the position passes over a group's distinct values, not its rows. Null
    values are ignored; a group without values gets no row.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    in_group = Window.partitionBy(group)
    so_far = F.sum("__n").over(in_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(group, value, so_far.alias("__so_far"), F.sum("__n").over(in_group).alias("__total"))
    reached = placed.filter(2 * F.col("__so_far") >= F.col("__total"))
    return reached.groupBy(group).agg(F.min(value).alias(out))


def period_growth(
    counts: DataFrame,
    key: str,
    period: str,
    value: str,
    prev: str = "prev_year_count",
    first: str = "drop",
) -> DataFrame:
    """Compare each period's ``value`` with the key's previous observed period.

    ``growth_rate`` is ``(value - prev) / prev * 100`` rounded half away from
    zero to 2 decimals from the exact integers, and ``absolute_change`` is
    ``value - prev``. The previous period is the previous row present, which
    may lie several periods back. ``first`` says what to do with each key's
    first period: ``"drop"`` the row, keep it with a ``"null"`` growth rate,
    or keep it with growth ``"zero"``; prev and change stay null when kept.
    """
    w = Window.partitionBy(key).orderBy(period)
    with_prev = counts.withColumn(prev, F.lag(value).over(w))
    cur = F.col(value)
    before = F.col(prev)
    rate = round_ratio((cur - before) * F.lit(100), before, 2)
    if first == "zero":
        rate = F.when(before.isNull(), F.lit(0.0)).otherwise(rate)
    out = with_prev.withColumn("growth_rate", rate).withColumn("absolute_change", cur - before)
    if first == "drop":
        out = out.filter(before.isNotNull())
    elif first not in ("null", "zero"):
        raise ValueError(f"first must be 'drop', 'null' or 'zero', not {first!r}")
    return out
