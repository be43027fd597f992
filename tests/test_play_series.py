"""Gapless play series and rank correlation against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from statistics import correlation

import pytest

from layerkit.plans.play_series import daily_series, rank_correlation


def test_daily_plays_add_up_over_gaps(spark):
    draw = random.Random(6)
    start = dt.date(2024, 2, 20)
    rows = [(f"s{s}", start + dt.timedelta(d), draw.randint(0, 10**12)) for s in range(30) for d in draw.sample(range(40), 1 + s % 9)]
    series = {}
    for r in daily_series(spark.createDataFrame(rows, "cm_song_id string, day date, plays long")).collect():
        series.setdefault(r.cm_song_id, {})[r.day] = r
    for song in {r[0] for r in rows}:
        seen, own = {day: plays for s, day, plays in rows if s == song}, series[song]
        first, last = min(seen), max(seen)
        assert sorted(own) == [first + dt.timedelta(d) for d in range((last - first).days + 1)]
        assert {d for d, r in own.items() if r.observed} == set(seen) and all(own[d].plays == p for d, p in seen.items())
        assert own[first].daily_plays is None
        assert sum(r.daily_plays or 0 for r in own.values()) == pytest.approx(seen[last] - seen[first], abs=1)
        for day, r in own.items():
            if day > first:
                assert r.plays - own[day - dt.timedelta(1)].plays == pytest.approx(r.daily_plays, abs=1)


def mean_places(values: list[int]) -> list[float]:
    return [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]


def test_rank_correlation_with_ties_and_missing_figures(spark):
    draw = random.Random(7)
    value = lambda n: draw.choice([None, *range(n)])
    rows = [(day, value(12), value(30)) for day in ("d1", "d2") for _ in range(200)]
    rows += [("same", 5, i) for i in range(9)] + [("one", 1, 2), ("one", None, 3), ("none", None, 1)]
    got = {r.day: (r.songs, r.rank_correlation) for r in rank_correlation(spark.createDataFrame(rows, "day string, a long, b long"), ["day"]).collect()}
    assert {k: got.pop(k) for k in ("same", "one", "none")} == {"same": (9, None), "one": (1, None), "none": (0, None)}
    for day, (n, coefficient) in got.items():
        pairs = [(a, b) for d, a, b in rows if d == day and a is not None and b is not None]
        a, b = zip(*pairs)
        assert n == len(pairs) and coefficient == pytest.approx(correlation(mean_places(list(a)), mean_places(list(b))))


def test_rank_correlation_of_a_group_in_many_ranges(spark):
    pairs = spark.range(3000).selectExpr("'d' AS day", "id * 7919 % 1009 AS a", "id * 7919 % 1009 + id * 31 % 700 AS b")
    found = rank_correlation(pairs, ["day"])
    # The pairs are ranked as they are read, without being written first.
    assert "Range (" in found._jdf.queryExecution().executedPlan().toString()
    a, b = zip(*[(r.a, r.b) for r in pairs.collect()])
    assert found.first().rank_correlation == pytest.approx(correlation(mean_places(list(a)), mean_places(list(b))), abs=1e-12)
