"""Account portfolios for all accounts at once.

The hosting service answers one account at a time with a page of its
repositories and a page of its recent events. Here the same profile is
computed for every account in one distributed job from three tables keyed
by login: ``accounts``, ``account_repos`` and ``account_events``.

Every per-account cut is a ``row_number`` filtered against a literal, which
Spark plans as a ``WindowGroupLimit`` before the shuffle: an account with a
huge history sends at most ``n`` rows per map task, so no task holds a whole
hot account. The nested arrays collect at most ``k`` rows per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforge.operators.shared import top_n_per_group

PAGE_SIZE = 100
TOP = 10



def repo_order() -> list[Column]:
    """A page of repositories: stars descending, then full_name, then repo_id."""
    return [F.col("stargazers_count").desc(), F.col("full_name").asc(), F.col("repo_id").asc()]


def event_order() -> list[Column]:
    """A page of events: most recent first, then event_id."""
    return [F.col("created_at").desc(), F.col("event_id").asc()]


def cap_per_account(df: DataFrame, login: str, order_by: list[Column], n: int | None = PAGE_SIZE) -> DataFrame:
    """Keep each account's first ``n`` rows in ``order_by``, as one page of a listing.

    Adds the 1-based ``position``. ``n=None`` lifts the cap (every row numbered).
    """
    return top_n_per_group(df, [login], order_by, n)


def cap_account_repos(repos: DataFrame, n: int | None = PAGE_SIZE) -> DataFrame:
    """Each account's ``n`` most-starred repositories, with their 1-based ``position``.

    Order: stars descending, then full_name, then repo_id. ``n=None`` keeps all.
    """
    return cap_per_account(repos, "owner_login", repo_order(), n)


def cap_account_events(events: DataFrame, n: int | None = PAGE_SIZE) -> DataFrame:
    """Each account's ``n`` most recent events, with their 1-based ``position``.

    Order: time descending, then event_id, since several events can share an
    instant. ``n=None`` keeps all.
    """
    return cap_per_account(events, "login", event_order(), n)


def _named_language() -> Column:
    """The repository language, with null and the empty string both as null."""
    return F.nullif(F.col("language"), F.lit(""))


def portfolio_totals(repos: DataFrame) -> DataFrame:
    """Per owner with at least one repository: counts, summed stars and forks, languages.

    ``languages_used`` counts distinct named languages (null and ``""``
    ignored); ``favorite_language`` is the most frequent one, ties to the
    smallest, ``'N/A'`` when there is none.
    """
    named = _named_language()
    return repos.groupBy(F.col("owner_login").alias("login")).agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.sum("stargazers_count").alias("total_stars"),
        F.sum("forks_count").alias("total_forks"),
        F.count_distinct(named).alias("languages_used"),
        F.coalesce(F.mode(named, deterministic=True), F.lit("N/A")).alias("favorite_language"),
    )


def language_breakdown(repos: DataFrame, k: int = TOP) -> DataFrame:
    """Each account's ``k`` most common named languages: (login, language, count, position)."""
    counts = (
        repos.filter(_named_language().isNotNull())
        .groupBy(F.col("owner_login").alias("login"), "language")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_n_per_group(counts, ["login"], [F.col("count").desc(), F.col("language").asc()], k)
    return ranked.select("login", "language", "count", "position")


def _first_event_removed(type_col: Column) -> Column:
    at = F.instr(type_col, "Event")
    return F.when(
        at > 0,
        F.concat(F.substring(type_col, F.lit(1), at - 1), F.substring(type_col, at + 5, 1 << 30)),
    ).otherwise(type_col)


def activity_breakdown(events: DataFrame, k: int = TOP) -> DataFrame:
    """Each account's ``k`` most frequent event types with counts and labels.

    A null type counts as ``""``. ``label`` drops the first ``Event`` from
    the type (``PushEvent`` gives ``Push``). Position 1 is the account's
    primary activity.
    """
    counts = events.groupBy(
        "login", F.coalesce(F.col("type"), F.lit("")).alias("event_type")
    ).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counts, ["login"], [F.col("count").desc(), F.col("event_type").asc()], k)
    return ranked.select(
        "login", "event_type", "count", "position", _first_event_removed(F.col("event_type")).alias("label")
    )


def _display_repo_fields() -> list[Column]:
    return [
        F.col("full_name").alias("name"),
        F.coalesce(F.col("language"), F.lit("N/A")).alias("language"),
        F.col("stargazers_count").alias("stars"),
        F.col("forks_count").alias("forks"),
        F.substring(F.coalesce(F.col("description"), F.lit("")), 1, 100).alias("description"),
        F.slice(F.coalesce(F.col("topics"), F.array().cast("array<string>")), 1, 5).alias("topics"),
    ]


def account_top_repos(repos: DataFrame, k: int = TOP) -> DataFrame:
    """Each account's ``k`` most-starred repositories as display records.

    Description cut to 100 characters (null becomes ``""``), topics to the
    first 5 (null becomes empty), a null language becomes ``'N/A'``.
    """
    ranked = cap_account_repos(repos, k)
    return ranked.select(F.col("owner_login").alias("login"), "position", *_display_repo_fields())


TOP_REPO_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("language", T.StringType()),
            T.StructField("stars", T.LongType()),
            T.StructField("forks", T.LongType()),
            T.StructField("description", T.StringType()),
            T.StructField("topics", T.ArrayType(T.StringType())),
        ]
    )
)
LANGUAGE_COUNT_TYPE = T.ArrayType(
    T.StructType([T.StructField("language", T.StringType()), T.StructField("count", T.LongType())])
)
ACTIVITY_COUNT_TYPE = T.ArrayType(
    T.StructType([T.StructField("event_type", T.StringType()), T.StructField("count", T.LongType())])
)


def _ordered_array(position: Column, fields: Sequence[Column], keep: Column | None = None) -> Column:
    """collect_list of structs in ``position`` order, the position dropped afterwards.

    Each account contributes at most one page of rows here, so the list is bounded.
    """
    item = F.struct(position.alias("pos"), F.struct(*fields).alias("item"))
    if keep is not None:
        item = F.when(keep, item)
    return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["item"])


def _ranked_counts(values: Column, k: int, name: str) -> Column:
    """The ``k`` most frequent values of a (bounded) array with their counts.

    Sorted by count descending, then value ascending, as structs
    ``(name, count)``. Used on one page of an account's rows, so the
    quadratic counting touches at most a page of values.
    """
    counted = F.transform(
        F.array_distinct(values),
        lambda v: F.struct(v.alias("value"), F.size(F.filter(values, lambda x: x == v)).cast("bigint").alias("count")),
    )

    def order(a: Column, b: Column) -> Column:
        return (
            F.when(a["count"] > b["count"], F.lit(-1))
            .when(a["count"] < b["count"], F.lit(1))
            .when(a["value"] < b["value"], F.lit(-1))
            .when(a["value"] > b["value"], F.lit(1))
            .otherwise(F.lit(0))
        )

    top = F.slice(F.array_sort(counted, order), 1, k)
    return F.transform(top, lambda x: F.struct(x["value"].alias(name), x["count"].alias("count")))


def account_profiles(
    accounts: DataFrame,
    repos: DataFrame,
    events: DataFrame,
    logins: Sequence[str] | None = None,
    page: int | None = PAGE_SIZE,
    k: int = TOP,
) -> DataFrame:
    """One nested profile per account row.

    Repositories and events are first capped to one page each (``page``
    rows). Over the capped repositories: total stars and forks (0 when none),
    languages used and the favourite one (``'N/A'`` when none), the ``k`` top
    repositories and the ``k`` most common languages. Over the capped events:
    the ``k`` most frequent types and the primary one (``'N/A'`` without
    events). Arrays are empty, never null. ``logins`` restricts the result to
    those logins (exact match); the filter is applied to all three inputs
    before any work, so it reaches the scans.
    """
    if logins is not None:
        wanted = sorted(set(logins))
        accounts = accounts.filter(F.col("login").isin(wanted))
        repos = repos.filter(F.col("owner_login").isin(wanted))
        events = events.filter(F.col("login").isin(wanted))

    # Capping runs before any join so its per-task limit comes first; the
    # left joins from ``accounts`` then drop logins without an account row.
    capped_repos = cap_account_repos(repos, page)
    capped_events = cap_account_events(events, page)

    # One aggregation per input over its capped page: totals, the top
    # repositories and the ranked language and type counts all come from
    # bounded per-login lists, so each table is scanned and shuffled once.
    named = _named_language()
    repo_side = capped_repos.groupBy(F.col("owner_login").alias("login")).agg(
        F.sum("stargazers_count").alias("total_stars"),
        F.sum("forks_count").alias("total_forks"),
        F.collect_list(named).alias("__languages"),
        _ordered_array(F.col("position"), _display_repo_fields(), F.col("position") <= F.lit(k)).alias(
            "top_repos"
        ),
    )
    repo_side = repo_side.select(
        "login",
        "total_stars",
        "total_forks",
        "top_repos",
        F.size(F.array_distinct("__languages")).cast("bigint").alias("languages_used"),
        _ranked_counts(F.col("__languages"), k, "language").alias("language_breakdown"),
    ).withColumn("favorite_language", F.try_element_at("language_breakdown", F.lit(1))["language"])
    event_side = capped_events.groupBy("login").agg(
        F.collect_list(F.coalesce(F.col("type"), F.lit(""))).alias("__types")
    )
    event_side = event_side.select(
        "login", _ranked_counts(F.col("__types"), k, "event_type").alias("activity_breakdown")
    ).withColumn("primary_type", F.try_element_at("activity_breakdown", F.lit(1))["event_type"])

    joined = accounts.join(repo_side, "login", "left").join(event_side, "login", "left")
    return joined.select(
        F.col("login").alias("username"),
        "name",
        "avatar_url",
        "bio",
        "location",
        "company",
        "created_at",
        "public_repos",
        "followers",
        "following",
        F.coalesce(F.col("total_stars"), F.lit(0).cast("bigint")).alias("total_stars"),
        F.coalesce(F.col("total_forks"), F.lit(0).cast("bigint")).alias("total_forks"),
        F.coalesce(F.col("favorite_language"), F.lit("N/A")).alias("favorite_language"),
        F.coalesce(F.col("primary_type"), F.lit("N/A")).alias("primary_activity"),
        F.coalesce(F.col("languages_used"), F.lit(0).cast("bigint")).alias("languages_used"),
        F.coalesce(F.col("top_repos"), F.array().cast(TOP_REPO_TYPE)).alias("top_repos"),
        F.coalesce(F.col("language_breakdown"), F.array().cast(LANGUAGE_COUNT_TYPE)).alias(
            "language_breakdown"
        ),
        F.coalesce(F.col("activity_breakdown"), F.array().cast(ACTIVITY_COUNT_TYPE)).alias(
            "activity_breakdown"
        ),
    )
