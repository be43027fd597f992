"""Property tests: the column rules against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layerkit.functions import normalize_date, parse_grouped_int

WS = " \t\r\n"


def counter_rule(text):
    """The counter rule written out directly: blank is 0, else sign and digits in 64 bits."""
    if text is None or text.strip(WS) == "":
        return 0
    core = text.replace(",", "").strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", core):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


def mdy_rule(text):
    """Strict month/day/year: 1-2 digit month and day, 4-digit year, a real day."""
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d).isoformat()
    except ValueError:
        return None


def grouped(n: int, sep: str = ",") -> str:
    return f"{n:,}".replace(",", sep)


counter_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,+- \t.eN/A_", max_size=14),
    st.integers(min_value=-(2**64), max_value=2**64).map(grouped),
    st.tuples(st.sampled_from(["", " ", "\t", " ,"]), st.integers(0, 10**12), st.sampled_from(["", " ", "\n", ", "])).map(
        lambda t: t[0] + grouped(t[1]) + t[2]
    ),
)

date_texts = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: f"{d.month:02d}/{d.day:02d}/{d.year}"),
    st.text(alphabet="0123456789/ -x", max_size=12),
    st.tuples(st.integers(0, 14), st.integers(0, 32), st.integers(0, 9999)).map(lambda t: f"{t[0]}/{t[1]}/{t[2]:04d}"),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(counter_texts, min_size=1, max_size=60))
def test_counter_rule_matches_its_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_grouped_int("v", on_error="null")).collect()]
    assert got == [counter_rule(t) for t in texts]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_month_day_year_matches_its_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(normalize_date("v")).collect()]
    assert got == [mdy_rule(t) for t in texts]
