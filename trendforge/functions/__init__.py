"""Column-level helpers shared by the operators.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation; none evaluates Python per row.
"""

from trendforge.functions.draws import hashed_uniform
from trendforge.functions.labels import compact_number
from trendforge.functions.rounding import round_half_up, round_ratio
from trendforge.functions.timeparse import parse_event_time, utc_hour, utc_day, utc_year

__all__ = [
    "compact_number",
    "hashed_uniform",
    "parse_event_time",
    "round_half_up",
    "round_ratio",
    "utc_day",
    "utc_hour",
    "utc_year",
]
