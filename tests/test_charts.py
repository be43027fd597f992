"""Weekly charts, unusual days and forecasts on made-up and delivered plays."""

from __future__ import annotations

import datetime as dt
from statistics import median

from layerkit.plans.charts import forecast_plays, unusual_rates, weekly_charts
from layerkit.plans.play_series import plays_by_day
from layerkit.sources.storage import stored

SCHEMA = "cm_song_id string, day date, plays long"
MONDAY = dt.date(2024, 5, 6)


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(n)


def test_chart_history(spark):
    # Made up: "a" leads, misses the second week and comes back below "b"; "c" only loses plays.
    rows = [("a", day(0), 10), ("a", day(6), 60), ("a", day(15), 70), ("b", day(1), 5), ("b", day(5), 25), ("b", day(8), 26), ("b", day(20), 90)]
    rows += [("c", day(0), 50), ("c", day(16), 40)]
    got = sorted(tuple(r) for r in weekly_charts(spark.createDataFrame(rows, SCHEMA), 2).collect())
    assert got == [
        (day(0), 1, "a", 50, None, 1, 1),
        (day(0), 2, "b", 20, None, 2, 1),
        (day(7), 1, "b", 1, 2, 1, 2),
        (day(14), 1, "b", 64, 1, 1, 3),
        (day(14), 2, "a", 10, None, 1, 2),
    ]


def test_unusual_days(spark):
    steady = [("steady", day(n), 100 * n + (5000 if n >= 6 else 0)) for n in range(9)]
    few = [("few", day(n), 10 * n * n * n) for n in range(7)]
    (found,) = unusual_rates(spark.createDataFrame(steady + few, SCHEMA)).collect()
    assert tuple(found) == ("steady", "2024-05-12", "2024-05-11", 5100.0, 100.0, 0.0, "rise")


def test_forecasts_hold_on_delivered_plays(spark, data_root):
    cutoff, target = dt.date(2024, 5, 24), dt.date(2024, 5, 31)
    plays = stored(plays_by_day(spark, f"{data_root}/sf0.01"), "plays")
    found = {r.cm_song_id: r for r in forecast_plays(plays, cutoff, target).collect()}
    true = {r.cm_song_id: r.plays for r in plays.where(f"day = '{target}' AND plays > 0").collect()}
    judged = [(found[s], t) for s, t in true.items() if s in found]
    error = lambda column: median(abs(r[column] - t) / t for r, t in judged)
    assert len(judged) >= 100 and error("forecast_plays") <= error("last_plays") / 10
    assert 0.8 <= sum(r.low_plays <= t <= r.high_plays for r, t in judged) / len(judged) <= 0.98
    assert all(0 <= r.low_plays <= r.forecast_plays <= r.high_plays for r in found.values())
    assert set(found) == {r.cm_song_id for r in plays.where(f"day <= '{cutoff}'").select("cm_song_id").distinct().collect()}


def test_a_forecast_without_a_trial(spark):
    rows = [("grows", day(0), 100), ("grows", day(1), 110), ("once", day(1), 1000), ("none", day(1), 0)]
    got = {r.cm_song_id: tuple(r)[1:] for r in forecast_plays(spark.createDataFrame(rows, SCHEMA), day(1), day(8)).collect()}
    assert got["grows"] == ("2024-05-07", 110, 180.0, 110.0, 250.0)
    assert got["none"] == ("2024-05-07", 0, 0.0, 0.0, 0.0)
    assert got["once"][2] > 1000
