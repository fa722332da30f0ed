"""Declared schemas for every table the library reads or writes.

Inputs are never inferred: inference costs an extra pass over the data and
turns event times and counters into whatever the first files happen to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)

REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("forks", T.LongType()),
        T.StructField("size_kb", T.LongType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("is_fork", T.BooleanType()),
        T.StructField("has_wiki", T.BooleanType()),
        T.StructField("has_issues", T.BooleanType()),
        T.StructField("open_issues", T.LongType()),
        T.StructField("license", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("distinct_size", T.LongType()),
    ]
)

# One JSON line of the hourly archive, as the hosting service emits it.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor", ACTOR),
        T.StructField("repo", REPO),
        T.StructField("payload", PAYLOAD),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# The landed log: raw events plus the text of unparsable lines and the
# archive file each line came from.
ACTIVITY_LOG_SCHEMA = T.StructType(
    list(RAW_EVENT_SCHEMA.fields)
    + [
        T.StructField("corrupt_record", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The flat event table every analysis takes.
FLAT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("forks", T.LongType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_year", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ARCHIVE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("public_repos", T.LongType()),
        T.StructField("followers", T.LongType()),
        T.StructField("following", T.LongType()),
    ]
)

ACCOUNT_REPOS_SCHEMA = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("owner_login", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
    ]
)

ACCOUNT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CATEGORY_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TOPIC_POOLS_SCHEMA = T.StructType(
    [
        T.StructField("pool_kind", T.StringType()),
        T.StructField("pool_key", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

STAR_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.LongType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Tables of a data folder, by name, with the schema each is read with.
TABLE_SCHEMAS = {
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "archive_files": ARCHIVE_FILES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_repos": ACCOUNT_REPOS_SCHEMA,
    "account_events": ACCOUNT_EVENTS_SCHEMA,
    "category_weights": CATEGORY_WEIGHTS_SCHEMA,
    "topic_pools": TOPIC_POOLS_SCHEMA,
    "star_tiers": STAR_TIERS_SCHEMA,
}


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def ddl(columns: str) -> T.StructType:
    """Build a StructType from a flat ``name type, ...`` list of simple types."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


# Result tables, as they are stored and read back.
RESULT_SCHEMAS = {
    "language_popularity": ddl("year int, language string, event_count bigint, rank int"),
    "top_repos_by_stars": ddl(
        "repo_name string, language string, max_stars bigint, max_forks bigint, total_events bigint"
    ),
    "topic_trends": ddl("year int, topic string, count bigint, rank int"),
    "yoy_language_growth": ddl(
        "year int, language string, event_count bigint, prev_year_count bigint,"
        " growth_rate double, absolute_change bigint"
    ),
    "star_distribution": ddl(
        "language string, repo_count bigint, avg_stars double, median_stars bigint,"
        " max_stars bigint, total_stars bigint, stddev_stars double"
    ),
    "activity_index": ddl(
        "repo_name string, language string, total_events bigint, distinct_event_types bigint,"
        " years_active bigint, max_stars bigint, activity_score bigint"
    ),
    "ecosystem_health": ddl(
        "language string, total_repos bigint, total_stars bigint, total_forks bigint,"
        " avg_topics double, total_events bigint, avg_stars_per_repo double,"
        " avg_forks_per_repo double, health_score double"
    ),
    "user_profiles": ddl(
        "username string, total_events bigint, repos_contributed bigint, languages_used bigint,"
        " years_active bigint, max_repo_stars bigint, favorite_language string,"
        " primary_activity string"
    ),
    "cleaning_audit": ddl(
        "raw_records bigint, clean_records bigint, removed_records bigint, removed_pct double"
    ),
}
