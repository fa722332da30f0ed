"""Ready-to-run jobs over a folder of tables.

Each job takes a session and a folder holding the tables by name
(``<data_dir>/activity_log.parquet`` and so on), reads them with their
declared schemas and returns the result as a lazy DataFrame. Jobs that store
tables (the report run, the dashboard refresh, result storage) do their
writes before returning and keep them below the session's shared folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.operators import accounts as acc
from trendforge.operators import cleaning as cl
from trendforge.operators import reports as rp
from trendforge.operators import sessions as se
from trendforge.operators import synth as sy
from trendforge.operators import trends as tr
from trendforge.operators import turning_points as tp
from trendforge.sources import archive as ar
from trendforge.sources.events import read_events, read_table
from trendforge.sources.results import read_result, write_table
from trendforge.plans import dashboard as db
from trendforge.plans import trend_report as trr
from trendforge.plans.synthetic_log import store_event_log
from trendforge.plans.workspace import job_dir
from trendforge.schema import RESULT_SCHEMAS


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, f"{data_dir.rstrip('/')}/activity_log.parquet", fmt="parquet")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.flatten_events(_log(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clean_events(_flat(spark, data_dir))


# Cleaning and shared rollups


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat event table, one row per log row."""
    return _flat(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean events every analysis uses."""
    return _clean(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and removed counts of the log."""
    return cl.cleaning_audit(_flat(spark, data_dir))


def yearly_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per (year, language)."""
    return cl.yearly_counts(_clean(spark, data_dir), "language")


def yearly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per (year, event_type)."""
    return cl.yearly_counts(_clean(spark, data_dir), "event_type")


def repo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (repo_name, language) with snapshot maxima and event counts."""
    return cl.repo_rollup(_clean(spark, data_dir))


# Trend analyses


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 dense-ranked languages per year."""
    return tr.language_popularity(_clean(spark, data_dir))


def top_repos_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-starred (repo, language) pairs."""
    return tr.top_repos_by_stars(_clean(spark, data_dir))


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-15 dense-ranked topics per year."""
    return tr.topic_trends(_clean(spark, data_dir))


def yoy_language_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language growth against the previous observed year."""
    return tr.yoy_growth(_clean(spark, data_dir), "language")


def yoy_growth_first_year_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language growth keeping each first year with a null rate."""
    return tr.yoy_growth(_clean(spark, data_dir), "language", first_year="null")


def yoy_growth_first_year_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language growth keeping each first year with a zero rate."""
    return tr.yoy_growth(_clean(spark, data_dir), "language", first_year="zero")


def yoy_topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mention growth against the previous observed year."""
    return tr.yoy_topic_growth(_clean(spark, data_dir))


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star spread per language with an approximate median."""
    return tr.star_distribution(_clean(spark, data_dir))


def star_distribution_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star spread per language with the exact lower median."""
    return tr.star_distribution(_clean(spark, data_dir), exact_median=True)


def star_distribution_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star statistics per language over events."""
    return tr.star_distribution_by_event(_clean(spark, data_dir))


def activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 repositories with the highest activity score."""
    return tr.activity_index(_clean(spark, data_dir))


def ecosystem_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language ecosystem metrics."""
    return tr.ecosystem_metrics(_clean(spark, data_dir))


def ecosystem_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language ecosystem metrics with a health score."""
    return tr.ecosystem_health(_clean(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most active accounts."""
    return tr.user_activity(_clean(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most active accounts with favourite language and activity."""
    return tr.user_profiles(_clean(spark, data_dir))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time clean events per language."""
    return tr.language_totals(_clean(spark, data_dir))


def top_repos_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-starred repository names."""
    return tr.top_repos_by_name(_clean(spark, data_dir))


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mentions per tag as written."""
    return tr.topic_totals(_clean(spark, data_dir))


def weighted_repo_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted stars, forks and open issues per repository."""
    flat = cl.flatten_events(_log(spark, data_dir), extra={"open_issues": "repo.open_issues"})
    return tr.weighted_repo_score(cl.clean_events(flat))


def language_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's predicted share of activity in the next five years."""
    return tr.language_forecast(_clean(spark, data_dir))


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that moved between main languages from one active year to the next."""
    return tr.language_migration(_clean(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's hundred repositories that gained the most stars."""
    return tr.trending_repos(_clean(spark, data_dir))


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of topics that repositories carry together, with their similarity."""
    return tr.related_topics(_clean(spark, data_dir))


def developer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts that took up a language in a year still use it later."""
    return tr.developer_retention(_clean(spark, data_dir))


def language_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a language's share of activity changed its trend."""
    return tp.language_turning_points(_clean(spark, data_dir))


# Account portfolios


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's events grouped into sessions without a pause of two hours."""
    return se.work_sessions(read_table(spark, data_dir, "account_events"))


def _accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_repos"),
        read_table(spark, data_dir, "account_events"),
    )


def cap_account_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's first page (100) of repositories by stars."""
    return acc.cap_account_repos(read_table(spark, data_dir, "account_repos"))


def cap_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's first page (100) of most recent events."""
    return acc.cap_account_events(read_table(spark, data_dir, "account_events"))


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars, forks and languages over each account's listed repositories."""
    return acc.portfolio_totals(read_table(spark, data_dir, "account_repos"))


def account_language_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's ten most common repository languages."""
    return acc.language_breakdown(read_table(spark, data_dir, "account_repos"))


def account_activity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's ten most frequent event types."""
    return acc.activity_breakdown(read_table(spark, data_dir, "account_events"))


def account_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's ten most-starred repositories as display records."""
    return acc.account_top_repos(read_table(spark, data_dir, "account_repos"))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested profile per account."""
    return acc.account_profiles(*_accounts(spark, data_dir))


# Logins requested by the not-found example: one known, one unknown, one
# differing only in case.
EXAMPLE_LOGINS = ["release-bot", "no-such-account", "RELEASE-BOT"]


def account_profiles_for_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the requested logins only; unknown logins give no row."""
    return acc.account_profiles(*_accounts(spark, data_dir), logins=EXAMPLE_LOGINS)


# Reports over the analyses


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events processed, languages tracked and years covered."""
    return rp.overview_of_counts(yearly_language_counts(spark, data_dir))


def language_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten leading languages on a full language-by-year grid."""
    return rp.language_timeline(tr.language_popularity(_clean(spark, data_dir)))


def language_timeline_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language timeline with one column per year."""
    return rp.language_timeline(tr.language_popularity(_clean(spark, data_dir)), wide=True)


def latest_year_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leading languages of the latest year."""
    return db.latest_year_languages(tr.language_popularity(_clean(spark, data_dir)))


def latest_year_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve leading topics of the latest year."""
    return db.latest_year_topics(tr.topic_trends(_clean(spark, data_dir)))


def growth_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen fastest-growing languages of the last full year."""
    return db.growth_year_slice(tr.yoy_growth(_clean(spark, data_dir)))


def language_share_of_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the latest-year language slice."""
    return rp.share_of_slice(latest_year_languages(spark, data_dir), "event_count")


def topic_share_of_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the latest-year topic slice."""
    return rp.share_of_slice(latest_year_topics(spark, data_dir), "count")


def stars_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most-starred repositories with positions."""
    return rp.leaderboard(tr.top_repos_by_stars(_clean(spark, data_dir)), db.stars_order())


def activity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most active repositories with positions."""
    return rp.leaderboard(tr.activity_index(_clean(spark, data_dir)), db.activity_order())


def star_leaders_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen languages with the highest mean stars."""
    return rp.star_leaders(tr.star_distribution(_clean(spark, data_dir)), "mean")


def star_leaders_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen languages with the most stars in total."""
    return rp.star_leaders(tr.star_distribution(_clean(spark, data_dir)), "total")


def health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health metrics of the five healthiest languages as percentages."""
    return rp.health_profile(tr.ecosystem_health(_clean(spark, data_dir)))


def compact_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short star and fork labels for the top repositories."""
    top = tr.top_repos_by_stars(_clean(spark, data_dir))
    labelled = rp.with_compact_numbers(top, {"stars_label": "max_stars", "forks_label": "max_forks"})
    return labelled.select("repo_name", "language", "stars_label", "forks_label")


# Synthetic draws over the account table

SEED = 42


def _weights(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    weights = read_table(spark, data_dir, "category_weights")
    return weights.filter(F.col("dimension") == F.lit(dimension)).dropDuplicates(["dimension", "year", "category"])


def weighted_category_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic event type per account from the event-type weights."""
    accounts = read_table(spark, data_dir, "accounts").select("login")
    drawn = sy.with_weighted_choice(
        accounts, _weights(spark, data_dir, "event_type"), "login", SEED, "event_type", out="event_type"
    )
    return drawn.select("login", "event_type")


def interpolate_year_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language weights for every year 2015-2026."""
    return sy.interpolate_weights(_weights(spark, data_dir, "language"))


def language_given_year_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic language per account from its creation year's weights."""
    accounts = read_table(spark, data_dir, "accounts").select("login", "created_at")
    drawn = sy.with_language_given_year(accounts, _weights(spark, data_dir, "language"), seed=SEED)
    return drawn.select("login", "year", "language")


def event_time_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic event time per account, weighted by year."""
    accounts = read_table(spark, data_dir, "accounts").select("login")
    drawn = sy.with_event_time(accounts, _weights(spark, data_dir, "year"), "login", seed=SEED)
    return drawn.select("login", "event_time", "event_year")


# Landed archive files


def read_archive_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a backwards walk takes under half the total bytes, with their line counts."""
    listing = read_table(spark, data_dir, "archive_files")
    budget = listing.agg(F.floor(F.sum("size_bytes") / F.lit(2)).cast("bigint").alias("__budget"))
    with_budget = listing.crossJoin(F.broadcast(budget))
    taken = ar.select_archive_files(with_budget, max_bytes=F.col("__budget")).drop("__budget")
    return ar.archive_budget_report(taken, _log(spark, data_dir))


# Pipelines that store tables


def _run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run, so that results read lazily outlive the next run."""
    return job_dir(spark, job, uuid4().hex)


def trend_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch trend report; one row per stored result."""
    base = _run_dir(spark, "trend_report")
    return trr.run_trend_report(spark, _log(spark, data_dir), f"{base}/results", f"{base}/work")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend report, then rebuild and store the dashboard's report tables."""
    base = _run_dir(spark, "dashboard")
    trr.run_trend_report(spark, _log(spark, data_dir), f"{base}/results", f"{base}/work")
    return db.refresh_dashboard(spark, f"{base}/results", f"{base}/reports")


def _store_popularity(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    path = f"{folder}/language_popularity"
    write_table(tr.language_popularity(_clean(spark, data_dir)), path, fmt="json")
    return read_result(spark, path, RESULT_SCHEMAS["language_popularity"])


def store_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store language popularity as JSON Lines and read it back."""
    return _store_popularity(spark, data_dir, _run_dir(spark, "stored"))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log lines that cleaning removes, with the reasons, and read them back."""
    rejected = cl.rejected_lines(_log(spark, data_dir))
    path = f"{_run_dir(spark, 'quarantine')}/rejected_lines"
    write_table(rejected, path, fmt="parquet")
    return read_result(spark, path, rejected.schema, fmt="parquet")


def reload_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a stored result, and a never-stored one as an empty table."""
    folder = _run_dir(spark, "reloaded")
    stored = _store_popularity(spark, data_dir, folder)
    missing = read_result(spark, f"{folder}/never_written", RESULT_SCHEMAS["language_popularity"])
    return stored.unionByName(missing)


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seeded synthetic nested event per account event, acted by that event's login."""
    base = read_table(spark, data_dir, "account_events").select("event_id", "login")
    return sy.generate_events(
        base,
        key="event_id",
        actor="login",
        weights=read_table(spark, data_dir, "category_weights").unionByName(
            sy.observed_weights(_log(spark, data_dir), {"license": "repo.license", "action": "payload.action"})
        ),
        pools=read_table(spark, data_dir, "topic_pools"),
        tiers=read_table(spark, data_dir, "star_tiers"),
        seed=SEED,
    )


def store_synthetic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a synthetic log as large as all archive files together; its lines and bytes by year and language."""
    size = read_table(spark, data_dir, "archive_files").agg(F.sum("size_bytes")).first()[0] or 0
    return store_event_log(
        spark,
        f"{_run_dir(spark, 'synthetic_log')}/events",
        target_bytes=size,
        weights=read_table(spark, data_dir, "category_weights"),
        pools=read_table(spark, data_dir, "topic_pools"),
        tiers=read_table(spark, data_dir, "star_tiers"),
        seed=SEED,
    )


def language_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of its year's clean events and its change in share."""
    return tr.language_share_trend(_clean(spark, data_dir))


def repo_metrics_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic stars, forks, size and open issues for every listed repository."""
    repos = read_table(spark, data_dir, "account_repos").select("repo_id", "owner_login")
    drawn = sy.with_repo_metrics(repos, read_table(spark, data_dir, "star_tiers"), "repo_id", seed=SEED)
    return drawn.select("repo_id", "owner_login", "stars", "forks", "size_kb", "open_issues")


def topics_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded synthetic topic tags for every listed repository.

    Each repository gets a year drawn from the preset year weights, then 0-7
    tags from its own language's pool, that year's pool and the generic pool
    (a language or year without a pool draws from the generic pool). Draws are
    keyed by ``repo_id``, so a repository listed twice gets the same tags, and
    the result does not depend on partitioning.
    """
    repos = read_table(spark, data_dir, "account_repos").select("repo_id", "owner_login", "language")
    weights = read_table(spark, data_dir, "category_weights")
    year_weights = (
        weights.filter(F.col("dimension") == F.lit("year"))
        .dropDuplicates(["dimension", "year", "category"])
        .select("category", "weight")
    )
    dated = sy.with_weighted_choice(repos, year_weights, "repo_id", SEED, "repo_year", out="year")
    dated = dated.withColumn("year", F.col("year").cast("int"))
    pools = read_table(spark, data_dir, "topic_pools")
    tagged = sy.with_topics(dated, pools, "repo_id", "language", "year", seed=SEED)
    return tagged.select("repo_id", "owner_login", "language", "year", "topics")
