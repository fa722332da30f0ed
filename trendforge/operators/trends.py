"""The trend analyses over clean events.

Each function takes clean events (``clean_events``) and returns a lazy
DataFrame; nothing is collected. Languages, names and topics are compared
exactly as stored unless a function says otherwise. Top-k results sort by
the metric, then by the key columns ascending in binary order, so the rows
at a cut are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendforge.functions.rounding import round_half_up, round_ratio
from trendforge.operators.cleaning import MAX_YEAR, MIN_YEAR, repo_rollup, yearly_counts
from trendforge.operators.shared import (
    dense_rank_cut,
    exact_lower_median,
    period_growth,
    top_k,
    top_n_per_group,
)


def language_popularity(events: DataFrame, max_rank: int = 20) -> DataFrame:
    """Dense rank of languages by event count within each year, ranks <= ``max_rank``.

    The window runs over the (year, language) rollup, never raw events, so
    each window partition holds one year's languages.
    """
    ranked = dense_rank_cut(yearly_counts(events, "language"), ["year"], "event_count", max_rank)
    return ranked.select("year", "language", "event_count", "rank")


def top_repos_by_stars(events: DataFrame, k: int = 100, rollup: DataFrame | None = None) -> DataFrame:
    """The ``k`` (repo_name, language) pairs with the most stars."""
    repos = rollup if rollup is not None else repo_rollup(events)
    order = [F.col("max_stars").desc_nulls_last(), F.col("repo_name").asc(), F.col("language").asc()]
    return top_k(repos, order, k).select("repo_name", "language", "max_stars", "max_forks", "total_events")


def top_repos_by_name(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` repository names with the most stars, merging a name's languages."""
    repos = events.groupBy("repo_name").agg(
        F.max("stars").alias("max_stars"),
        F.max("forks").alias("max_forks"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return top_k(repos, [F.col("max_stars").desc_nulls_last(), F.col("repo_name").asc()], k)


def _lower_letters(text: Column) -> Column:
    """Lower case letter by letter: a final Greek sigma has no form of its own."""
    return F.lower(F.translate(text, "\u03a3", "\u03c3"))


def topic_mentions(events: DataFrame, lower: bool = True) -> DataFrame:
    """One row per topic mention: (event_year, topic).

    Every array element is a mention, repeats included; null arrays give
    none; null elements and empty strings are dropped. ``lower`` lower-cases
    each tag without trimming, so ``'api '`` and ``'api'`` stay apart.
    """
    tag = F.col("tag")
    mentions = events.select("event_year", F.explode("topics").alias("tag")).filter(
        tag.isNotNull() & (tag != F.lit(""))
    )
    return mentions.select("event_year", (_lower_letters(tag) if lower else tag).alias("topic"))


def topic_trends(events: DataFrame, max_rank: int = 15) -> DataFrame:
    """Dense rank of lower-cased topics by mentions within each year, ranks <= ``max_rank``."""
    counts = topic_mentions(events).groupBy(F.col("event_year").alias("year"), "topic").agg(
        F.count(F.lit(1)).alias("count")
    )
    return dense_rank_cut(counts, ["year"], "count", max_rank).select("year", "topic", "count", "rank")


def topic_totals(events: DataFrame) -> DataFrame:
    """All-time mentions per tag exactly as written (case and spaces kept)."""
    return topic_mentions(events, lower=False).groupBy("topic").agg(F.count(F.lit(1)).alias("mentions"))


def yoy_growth(events: DataFrame, key: str = "language", first_year: str = "drop") -> DataFrame:
    """Each year's count against the key's previous observed year.

    The previous year is the previous one present, possibly several calendar
    years back, and a partial last year is compared as if it were whole.
    ``first_year`` is ``"drop"`` (the default), ``"null"`` or ``"zero"``; see
    ``period_growth``.
    """
    grown = period_growth(yearly_counts(events, key), key, "year", "event_count", first=first_year)
    return grown.select(
        "year", key, "event_count", "prev_year_count", "growth_rate", "absolute_change"
    )


def yoy_topic_growth(events: DataFrame) -> DataFrame:
    """Year-over-year growth of lower-cased topic mentions, every topic, no rank cut."""
    counts = topic_mentions(events).groupBy(F.col("event_year").alias("year"), "topic").agg(
        F.count(F.lit(1)).alias("mention_count")
    )
    grown = period_growth(counts, "topic", "year", "mention_count")
    return grown.select(
        "year", "topic", "mention_count", "prev_year_count", "growth_rate", "absolute_change"
    )


def language_totals(events: DataFrame) -> DataFrame:
    """All-time clean events per language, most active first."""
    counts = events.groupBy("language").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.orderBy(F.col("event_count").desc(), F.col("language").asc())


def star_distribution(
    events: DataFrame,
    exact_median: bool = False,
    accuracy: int = 10000,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Spread of stars over each language's repositories.

    A repository's stars is its ``max_stars``. The median is a stored value:
    by default ``percentile_approx`` (a mergeable sketch, rank error within
    n/accuracy); ``exact_median=True`` takes the exact lower median, the value
    at ascending position ceil(n/2), from the counts of each star value
    (``exact_lower_median``). The deviation is the
    sample one (null for fewer than two repositories).
    """
    repos = rollup if rollup is not None else repo_rollup(events)
    stars = F.col("max_stars")
    aggs = [
        F.count(F.lit(1)).alias("repo_count"),
        F.count(stars).alias("n"),
        F.sum(stars).alias("total_stars"),
        F.max(stars).alias("max_stars"),
        F.stddev_samp(stars).alias("sd"),
    ]
    if exact_median:
        stats = repos.groupBy("language").agg(*aggs)
        medians = exact_lower_median(repos, "language", "max_stars", out="median_stars")
        medians = medians.withColumnRenamed("language", "__m_language")
        stats = stats.join(medians, stats["language"].eqNullSafe(medians["__m_language"]), "left")
    else:
        median = F.percentile_approx(stars, 0.5, accuracy).cast("bigint").alias("median_stars")
        stats = repos.groupBy("language").agg(*aggs, median)
    return stats.select(
        "language",
        "repo_count",
        round_ratio(F.col("total_stars"), F.col("n"), 2).alias("avg_stars"),
        "median_stars",
        "max_stars",
        "total_stars",
        round_half_up(F.col("sd"), 2).alias("stddev_stars"),
    )


def star_distribution_by_event(events: DataFrame) -> DataFrame:
    """Star statistics per language over events, with the population deviation."""
    stars = F.col("stars")
    stats = events.groupBy("language").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(stars).alias("n"),
        F.sum(stars).alias("total"),
        F.max(stars).alias("max_stars"),
        F.stddev_pop(stars).alias("sd"),
    )
    return stats.select(
        "language",
        "event_count",
        round_ratio(F.col("total"), F.col("n"), 2).alias("avg_stars"),
        "max_stars",
        round_half_up(F.col("sd"), 2).alias("stddev_stars"),
    )


def activity_index(
    events: DataFrame,
    k: int = 100,
    min_year: int = MIN_YEAR,
    max_year: int = MAX_YEAR,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Score each (repo_name, language): events x distinct non-null types x distinct years.

    The score is 0 when every event type is null. Years are counted with a
    bitmask, so the only distinct aggregate is over event types and the plan
    needs one shuffle on the repository key. ``rollup`` may be a
    ``repo_rollup(events, activity=True)`` already computed, which saves
    that shuffle.
    """
    stats = rollup if rollup is not None else repo_rollup(events, activity=True, min_year=min_year, max_year=max_year)
    scored = stats.withColumn(
        "activity_score",
        F.col("total_events") * F.col("distinct_event_types") * F.col("years_active"),
    )
    order = [F.col("activity_score").desc(), F.col("repo_name").asc(), F.col("language").asc()]
    return top_k(scored, order, k).select(
        "repo_name",
        "language",
        "total_events",
        "distinct_event_types",
        "years_active",
        "max_stars",
        "activity_score",
    )


def ecosystem_metrics(events: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Per language, over its repositories: counts, sums and per-repository means.

    Means are of the non-null values, rounded half away from zero to 2 decimals
    from exact integer sums.
    """
    repos = rollup if rollup is not None else repo_rollup(events)
    sums = repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.sum("max_stars").alias("total_stars"),
        F.sum("max_forks").alias("total_forks"),
        F.sum("max_topics").alias("sum_topics"),
        F.count("max_topics").alias("n_topics"),
        F.sum("total_events").alias("total_events"),
        F.count("max_stars").alias("n_stars"),
        F.count("max_forks").alias("n_forks"),
    )
    return sums.select(
        "language",
        "total_repos",
        "total_stars",
        "total_forks",
        round_ratio(F.col("sum_topics"), F.col("n_topics"), 2).alias("avg_topics"),
        "total_events",
        round_ratio(F.col("total_stars"), F.col("n_stars"), 2).alias("avg_stars_per_repo"),
        round_ratio(F.col("total_forks"), F.col("n_forks"), 2).alias("avg_forks_per_repo"),
    )


HEALTH_METRICS = ["total_repos", "total_stars", "total_forks", "total_events", "avg_topics"]


def max_normalised_score(df: DataFrame, metrics: list[str], points: float, name: str) -> DataFrame:
    """Add ``name = round(sum(points * m / max(m)), 2)`` over ``metrics``.

    The maxima come from a window over all rows, which must be few (one per
    language), so that ``df`` is computed once. A term is 0 when its maximum is
    null or <= 0 or the row's value is null; weights are not rescaled.
    """
    everything = Window.partitionBy(F.lit(0))
    joined = df.withColumns({f"__max_{m}": F.max(m).over(everything) for m in metrics})
    score: Column = F.lit(0.0)
    for m in metrics:
        top = F.col(f"__max_{m}")
        value = F.col(m)
        term = F.when(
            top.isNotNull() & (top > 0) & value.isNotNull(),
            F.lit(points) * value.cast("double") / top.cast("double"),
        ).otherwise(F.lit(0.0))
        score = score + term
    return joined.withColumn(name, round_half_up(score, 2)).drop(*[f"__max_{m}" for m in metrics])


def ecosystem_health(
    events: DataFrame, points: float = 20.0, metrics: DataFrame | None = None
) -> DataFrame:
    """Ecosystem metrics plus a 0-100 ``health_score``, 20 points per metric.

    The metrics are repositories, stars, forks, events and the already
    rounded ``avg_topics``, each relative to the best language.
    """
    base = metrics if metrics is not None else ecosystem_metrics(events)
    return max_normalised_score(base, HEALTH_METRICS, points, "health_score")


_USER_COLUMNS = [
    "username",
    "total_events",
    "repos_contributed",
    "languages_used",
    "years_active",
    "max_repo_stars",
]


def _top_users(stats: DataFrame, k: int | None) -> DataFrame:
    order = [F.col("total_events").desc(), F.col("username").asc_nulls_last()]
    return top_k(stats, order, k)


def _of_top_users(events: DataFrame, k: int | None) -> DataFrame:
    """The events of the ``k`` most active accounts, so that only those are profiled."""
    if k is None:
        return events
    totals = events.groupBy(F.col("actor_login").alias("username")).agg(F.count(F.lit(1)).alias("total_events"))
    leaders = _top_users(totals, k).select("username")
    return events.join(leaders, F.col("actor_login").eqNullSafe(F.col("username")), "left_semi")


def _account_stats(events: DataFrame, k: int | None) -> DataFrame:
    """One row per account: totals, distinct values, and the commonest language and event type.

    Every event counts once for its repository, its language, its type and its year. The
    counts of each (account, value) come first, so an automation account with a
    large share of the events is spread over many tasks; one more aggregation
    over these few rows gives all columns, distinct values and modes alike.
    """
    values = F.inline(
        F.array(
            *(
                F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("string").alias("value"))
                for kind in ("repo_name", "language", "event_type", "event_year")
            )
        )
    )
    counted = (
        _of_top_users(events, k)
        .select("actor_login", "stars", values)
        .groupBy(F.col("actor_login").alias("username"), "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("stars").alias("stars"))
    )

    def of_kind(kind: str, column: Column) -> Column:
        return F.when((F.col("kind") == kind) & F.col("value").isNotNull(), column)

    def commonest(kind: str) -> Column:
        # Of equally common values the smallest.
        return F.min(of_kind(kind, F.struct((-F.col("n")).alias("less"), "value")))["value"]

    return counted.groupBy("username").agg(
        F.sum(F.when(F.col("kind") == "language", F.col("n"))).alias("total_events"),
        F.count(of_kind("repo_name", F.lit(1))).alias("repos_contributed"),
        F.count(of_kind("language", F.lit(1))).alias("languages_used"),
        F.count(of_kind("event_year", F.lit(1))).alias("years_active"),
        F.max("stars").alias("max_repo_stars"),
        commonest("language").alias("favorite_language"),
        F.coalesce(commonest("event_type"), F.lit("Unknown")).alias("primary_activity"),
    )


def user_activity(events: DataFrame, k: int = 5000) -> DataFrame:
    """The ``k`` most active accounts: events, distinct repos, languages, years, best stars.

    A null login is one group of its own.
    """
    return _top_users(_account_stats(events, k), k).select(*_USER_COLUMNS)


def user_profiles(events: DataFrame, k: int = 5000) -> DataFrame:
    """``user_activity`` plus favourite language and most frequent event type.

    Ties go to the smallest value. Null types are skipped; an account whose types
    are all null gets ``'Unknown'``.
    """
    stats = _account_stats(events, k)
    return _top_users(stats, k).select(*_USER_COLUMNS, "favorite_language", "primary_activity")


def weighted_repo_score(
    events: DataFrame, weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
) -> DataFrame:
    """Score each (repo_name, language) by ``0.4 stars + 0.3 forks + 0.3 open issues``.

    Each input is the repository's largest non-null snapshot; a null maximum
    counts as 0. Expects an ``open_issues`` column, e.g. from
    ``flatten_events(log, extra={"open_issues": "repo.open_issues"})``.
    """
    maxima = events.groupBy("repo_name", "language").agg(
        F.max("stars").alias("max_stars"),
        F.max("forks").alias("max_forks"),
        F.max("open_issues").alias("max_open_issues"),
    )
    ws, wf, wo = weights
    score = (
        F.lit(ws) * F.coalesce(F.col("max_stars"), F.lit(0)).cast("double")
        + F.lit(wf) * F.coalesce(F.col("max_forks"), F.lit(0)).cast("double")
        + F.lit(wo) * F.coalesce(F.col("max_open_issues"), F.lit(0)).cast("double")
    )
    scored = maxima.withColumn("score", score)
    return scored.orderBy(F.col("score").desc(), F.col("repo_name").asc(), F.col("language").asc())


def language_share_trend(events: DataFrame, key: str = "language") -> DataFrame:
    """Each key's share of its year's clean events and the change from its previous observed year.

    ``share = event_count / year_total``; ``share_change = share - prev_share``
    where the previous year is the key's previous year present (null for its
    first). Shares take out overall growth, so a language can gain events
    while losing ground. Windows run over the (year, key) rollup only.
    """
    counts = yearly_counts(events, key)
    year_total = F.sum("event_count").over(Window.partitionBy("year"))
    shared = counts.withColumn("year_total", year_total).withColumn(
        "share", F.col("event_count").cast("double") / F.col("year_total").cast("double")
    )
    prev = F.lag("share").over(Window.partitionBy(key).orderBy("year"))
    return shared.withColumn("prev_share", prev).select(
        "year",
        key,
        "event_count",
        "year_total",
        "share",
        "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def language_forecast(events: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Each language's share of activity in the next years, on a straight line through its past shares.

    The line is the least-squares fit over every observed year, a year without
    the language counting as share 0. Shares are used because a partial last
    year would read as a decline in counts. Predictions stay within 0 and 1.
    """
    counts = yearly_counts(events, "language")
    share = F.col("event_count") / F.sum("event_count").over(Window.partitionBy("year"))
    # Every observed year; the window runs over one row per year and language.
    years = F.collect_set("year").over(Window.partitionBy())
    shares = counts.select("language", "year", share.alias("share"), years.alias("years"))
    # Years are counted from the last one, which keeps the sums small and exact.
    age = F.col("year") - F.array_max("years")
    lines = shares.groupBy("language").agg(
        F.first("years").alias("years"),
        F.sum("share").alias("shares"),
        F.sum(F.col("share") * age).alias("aged_shares"),
        F.coalesce(F.max(F.when(age == 0, F.col("share"))), F.lit(0.0)).alias("last_share"),
    )
    n = F.size("years")
    last = F.array_max("years")

    def total(of) -> Column:
        return F.aggregate("years", F.lit(0.0), lambda so_far, year: so_far + of(year - last))

    mean_age = total(lambda x: x) / n
    spread = total(lambda x: x * x) - n * mean_age * mean_age
    slope = F.when(n > 1, F.try_divide(F.col("aged_shares") - mean_age * F.col("shares"), spread)).otherwise(0.0)
    fitted = lines.select(
        "language",
        "last_share",
        last.alias("last"),
        slope.alias("slope"),
        (F.col("shares") / n - slope * mean_age).alias("at_last"),
        F.explode(F.sequence(F.lit(1), F.lit(years_ahead))).alias("ahead"),
    )
    predicted = F.col("at_last") + F.col("slope") * F.col("ahead")
    return fitted.select(
        "language",
        (F.col("last") + F.col("ahead")).alias("year"),
        "last_share",
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), predicted)).alias("predicted_share"),
    )


def language_migration(events: DataFrame) -> DataFrame:
    """How many accounts moved between main languages from one active year to the next.

    An account's main language of a year has most of its events, ties going to
    the smallest name. Accounts that keep their language are counted as well.
    """
    counts = (
        events.filter(F.col("actor_login").isNotNull())
        .groupBy("actor_login", F.col("event_year").alias("year"), "language")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    main = counts.groupBy("actor_login", "year").agg(F.min(F.struct(-F.col("n"), "language")).alias("most"))
    before = F.lag("most.language").over(Window.partitionBy("actor_login").orderBy("year"))
    moves = main.select("year", before.alias("from_language"), F.col("most.language").alias("to_language"))
    return (
        moves.filter(F.col("from_language").isNotNull())
        .groupBy("year", "from_language", "to_language")
        .agg(F.count(F.lit(1)).alias("developers"))
    )


def trending_repos(events: DataFrame, k: int = 100) -> DataFrame:
    """Per year, the ``k`` repositories that gained most stars since the last year they were seen in."""
    yearly = (
        events.filter(F.col("stars").isNotNull())
        .groupBy(F.col("event_year").alias("year"), "repo_name")
        .agg(F.max("stars").alias("stars"))
    )
    before = F.lag("stars").over(Window.partitionBy("repo_name").orderBy("year"))
    gains = (
        yearly.withColumn("prev_stars", before)
        .filter(F.col("prev_stars").isNotNull())
        .withColumn("stars_gained", F.col("stars") - F.col("prev_stars"))
    )
    top = top_n_per_group(gains, ["year"], [F.col("stars_gained").desc(), F.col("repo_name").asc()], k)
    return top.select("year", "position", "repo_name", "stars", "prev_stars", "stars_gained")


def related_topics(events: DataFrame) -> DataFrame:
    """Pairs of topics that repositories carry together, and how alike their repositories are.

    A repository carries every lower-cased tag of any of its events.
    ``similarity`` is the repositories with both over those with either.
    """
    tag = F.col("tag")
    tags = (
        events.select("repo_name", F.explode("topics").alias("tag"))
        .filter(tag.isNotNull() & (tag != F.lit("")))
        .select("repo_name", _lower_letters(tag).alias("topic"))
        .distinct()
    )
    sizes = tags.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    first = tags.withColumnRenamed("topic", "topic_a")
    second = tags.withColumnRenamed("topic", "topic_b")
    pairs = (
        first.join(second, "repo_name")
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    sized = pairs.join(sizes.select(F.col("topic").alias("topic_a"), F.col("size").alias("size_a")), "topic_a").join(
        sizes.select(F.col("topic").alias("topic_b"), F.col("size").alias("size_b")), "topic_b"
    )
    either = F.col("size_a") + F.col("size_b") - F.col("repos")
    return sized.select("topic_a", "topic_b", "repos", (F.col("repos") / either).alias("similarity"))


def developer_retention(events: DataFrame) -> DataFrame:
    """How many of the accounts that took up a language in a year still use it in each later year.

    Accounts with the same language and ``first_year`` form a group. One row per
    group and year up to the last year of the events: ``language, first_year,
    year, developers, retention``, the latter relative to the size of the group.
    """
    active = events.where("actor_login IS NOT NULL").select("actor_login", "language", "event_year").distinct()
    # An account and language has one row per year here.
    own = Window.partitionBy("actor_login", "language")
    counts = (
        active.withColumn("first_year", F.min("event_year").over(own))
        .groupBy("language", "first_year", "event_year")
        .agg(F.count(F.lit(1)).alias("developers"))
    )
    last = events.agg(F.max("event_year").alias("last_year"))
    groups = counts.groupBy("language", "first_year").agg(
        F.map_from_entries(F.collect_list(F.struct("event_year", "developers"))).alias("by_year")
    )
    years = groups.crossJoin(F.broadcast(last)).withColumn("year", F.explode(F.sequence("first_year", "last_year")))
    developers = F.coalesce(F.try_element_at("by_year", F.col("year")), F.lit(0))
    return years.select(
        "language",
        "first_year",
        "year",
        developers.alias("developers"),
        (developers / F.try_element_at("by_year", F.col("first_year"))).alias("retention"),
    )
