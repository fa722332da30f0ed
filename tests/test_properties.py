"""Randomised checks of the column helpers against plain-Python definitions.

Each test builds a few thousand seeded cases and evaluates them in one Spark
job, so the comparison is wide without many round trips.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from trendforge.functions.labels import compact_number
from trendforge.functions.rounding import round_ratio
from trendforge.functions.timeparse import parse_event_time, utc_year


def _half_away(x: Fraction, scale: int) -> float:
    factor = 10**scale
    scaled = abs(x) * factor
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (whole if x >= 0 else -whole) / factor


def test_round_ratio_matches_exact_rationals(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(3000):
        d = rng.choice([1, 2, 3, 7, 8, 16, 125, 1000, 999_983, rng.randint(1, 10**12)]) * rng.choice([1, -1])
        n = rng.randint(-(10**15), 10**15) if rng.random() < 0.5 else rng.randint(-50, 50)
        cases.append((n, d, rng.choice([0, 1, 2, 3])))
    df = spark.createDataFrame(cases, "n bigint, d bigint, s int")
    got = df.select(
        "n", "d", "s", *[round_ratio(F.col("n"), F.col("d"), s).alias(f"r{s}") for s in range(4)]
    ).collect()
    for row in got:
        expected = _half_away(Fraction(row.n, row.d), row.s)
        assert row[f"r{row.s}"] == expected, (row.n, row.d, row.s)


def _python_label(x: int) -> str:
    def one_decimal(unit: int, suffix: str) -> str:
        tenths = int(Fraction(x * 10, unit) + Fraction(1, 2))
        return f"{tenths // 10}.{tenths % 10}{suffix}"

    if x >= 1_000_000:
        return one_decimal(1_000_000, "M")
    if x >= 1_000:
        return one_decimal(1_000, "K")
    return str(x)


def test_compact_labels_match_a_plain_definition(spark):
    rng = random.Random(11)
    values = [rng.choice([rng.randint(0, 2000), rng.randint(0, 2_000_000), rng.randint(0, 10**10)]) for _ in range(3000)]
    values += [999, 1000, 999_949, 999_950, 999_999, 1_000_000, 1_049_999, 1_050_000]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    for row in df.select("x", compact_number(F.col("x")).alias("label")).collect():
        assert row.label == _python_label(row.x), row.x


_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _python_instant(text: str | None) -> int | None:
    """Epoch microseconds of a valid event time, else None (independent reference parser)."""
    if text is None or not _SHAPE.match(text):
        return None
    body, zone = text, dt.timezone.utc
    if body.endswith("Z"):
        body = body[:-1]
    elif body[-6] in "+-":
        sign = 1 if body[-6] == "+" else -1
        zone = dt.timezone(sign * dt.timedelta(hours=int(body[-5:-3]), minutes=int(body[-2:])))
        body = body[:-6]
    date_part, time_part = body[:10], body[11:]
    frac = 0
    if "." in time_part:
        time_part, digits = time_part.split(".")
        frac = int((digits + "000000")[:6])
    try:
        y, m, d = (int(p) for p in date_part.split("-"))
        hh, mm, ss = (int(p) for p in time_part.split(":"))
        moment = dt.datetime(y, m, d, hh, mm, ss, frac, tzinfo=zone)
    except ValueError:
        return None
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_event_time_parsing_matches_a_plain_parser(spark):
    rng = random.Random(3)
    texts = [None, "", "not-a-date", "1633095390", "2020-1-01T00:00:00Z", "2020-01-01T00:00Z"]
    for _ in range(3000):
        y = rng.randint(2010, 2031)
        m = rng.randint(0, 13)
        d = rng.randint(0, 32)
        hh, mm, ss = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice(["T", "T", " "])
        frac = rng.choice(["", "", f".{rng.randint(0, 999):03d}", f".{rng.randint(0, 9)}"])
        zone = rng.choice(["Z", "Z", "", f"+{rng.randint(0, 14):02d}:{rng.choice([0, 30]):02d}", "-05:00"])
        texts.append(f"{y:04d}-{m:02d}-{d:02d}{sep}{hh:02d}:{mm:02d}:{ss:02d}{frac}{zone}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = parse_event_time(F.col("t"))
    rows = df.select("t", F.unix_micros(ts).alias("us"), utc_year(ts).alias("year")).collect()
    for row in rows:
        expected = _python_instant(row.t)
        assert row.us == expected, row.t
        if expected is not None:
            year = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=expected)).year
            assert row.year == year, row.t


def _python_interpolation(rows, first=2015, last=2026):
    known_years = sorted({y for y, _, _ in rows})
    weight = {(y, c): w for y, c, w in rows}
    out = {}
    for c in sorted({c for _, c, _ in rows}):
        for y in range(first, last + 1):
            below = [k for k in known_years if k <= y]
            above = [k for k in known_years if k >= y]
            if not below:
                v = weight.get((above[0], c), 0.0)
            elif not above:
                v = weight.get((below[-1], c), 0.0)
            else:
                a, b = below[-1], above[0]
                wa, wb = weight.get((a, c), 0.0), weight.get((b, c), 0.0)
                v = wa if a == b else wa + (wb - wa) * (y - a) / (b - a)
            out[(y, c)] = v
    return out


def test_exact_lower_median_matches_sorting(spark):
    from trendforge.operators.shared import exact_lower_median

    rng = random.Random(11)
    extremes = [-(2**63), 2**63 - 1, -1, 0, 65535, 65536, -65536, 2**48, -(2**48) - 1]
    rows = []
    for g in ["hot", "a", "b", "c", None]:
        size = 3000 if g == "hot" else rng.randint(1, 40)
        for _ in range(size):
            roll = rng.random()
            if roll < 0.05:
                v = None
            elif roll < 0.25:
                v = rng.choice(extremes)
            elif roll < 0.5:
                v = rng.randint(0, 5)
            else:
                v = rng.randint(-(2**62), 2**62)
            rows.append((g, v))
    rows.append(("only_nulls", None))
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    got = {r.g: r.median for r in exact_lower_median(df, "g", "v").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g and v is not None)
        if values:
            expected[g] = values[(len(values) + 1) // 2 - 1]
    assert got == expected


@pytest.mark.parametrize("values", [[0, 1, 2, 3, 4, 5, 70000], [7], [-3]])
def test_exact_lower_median_with_shared_leading_digits(spark, values):
    from trendforge.operators.shared import exact_lower_median

    rng = random.Random(len(values))
    rows = [(g, rng.choice(values)) for g in ["x", "y", "z"] for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.median for r in exact_lower_median(df, "g", "v").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        ordered = sorted(v for h, v in rows if h == g)
        expected[g] = ordered[(len(ordered) + 1) // 2 - 1]
    assert got == expected
