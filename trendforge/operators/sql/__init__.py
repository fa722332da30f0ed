"""DuckDB statements that state what a query returns, for checking the Spark jobs.

Each ``<name>.sql`` file is one query's body over the tables registered as
views under their names. Bodies that read events refer to ``flat`` (every
log row, flattened, with ``is_clean``) and ``clean_events``, defined once in
``_events.sql``; ``oracle_sql`` prefixes those definitions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Queries whose final result equals another query's.
SAME_RESULT_AS = {
    "store_result": "language_popularity",
    "reload_result": "language_popularity",
    "ingest_landed_files": "clean_events",
    "streaming_cleaning_audit": "cleaning_audit",
    "streaming_language_popularity": "language_popularity",
}


def oracle_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (_HERE / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text().strip()
    events = (_HERE / "_events.sql").read_text().strip()
    return f"WITH {events}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """Every query that has DuckDB SQL, by name."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
    return {name: oracle_sql(name) for name in names + sorted(SAME_RESULT_AS)}
