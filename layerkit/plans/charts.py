"""Weekly charts, unusual jumps and forecasts from each song's plays over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators.transforms import top_n_per_group
from layerkit.plans.play_series import _DAYS, plays_by_day
from layerkit.sources.storage import stored

# Rates that a song needs before one of them can be called unusual, and how many
# times the usual spread a rate must lie from the usual rate.
LEAST_RATES = 7
SPREADS = 10


def weekly_charts(plays: DataFrame, n: int) -> DataFrame:
    """The ``n`` songs that gained most plays in each week (Monday to Sunday), with their chart history.

    ``plays`` has cm_song_id, day and plays.  A song's gain is counted from its last
    day before the week, or from its first day if it is new.
    """
    week = F.to_date(F.date_trunc("week", "day")).alias("week_start")
    weeks = plays.groupBy("cm_song_id", week).agg(F.max_by("plays", "day").alias("last"), F.min_by("plays", "day").alias("first"))
    before = F.lag("last").over(Window.partitionBy("cm_song_id").orderBy("week_start"))
    gains = weeks.select("week_start", "cm_song_id", (F.col("last") - F.coalesce(before, "first")).alias("plays_gained"))
    order = [F.desc("plays_gained"), F.asc("cm_song_id")]
    charts = top_n_per_group(gains.where("plays_gained > 0"), ["week_start"], order, n, salt_cols=["cm_song_id"])
    by_song = Window.partitionBy("cm_song_id").orderBy("week_start")
    so_far = by_song.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(by_song) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start",
        F.col("place").cast("int").alias("place"),
        "cm_song_id",
        "plays_gained",
        F.when(week_before, F.lag("place").over(by_song)).cast("int").alias("previous_place"),
        F.min("place").over(so_far).cast("int").alias("best_place"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"),
    )


def weekly_song_chart(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The weekly chart: who gained most plays, last week's place, best place and weeks on the chart."""
    return weekly_charts(plays_by_day(spark, tables_dir), n)


def unusual_rates(plays: DataFrame) -> DataFrame:
    """Days on which a song's plays a day lie far from its median.

    The spread is the median distance of its daily rates from their median, so a
    few wild days don't hide themselves.  A song has at most one rate a day.
    """
    by_song = Window.partitionBy("cm_song_id")
    previous = lambda c: F.lag(c).over(by_song.orderBy("day"))
    steps = plays.select("cm_song_id", "day", previous("day").alias("before"), (F.col("plays") - previous("plays")).alias("change"))
    rates = steps.where("before IS NOT NULL").withColumn("daily_rate", F.col("change") / F.datediff("day", "before"))
    usual = rates.withColumn("usual_rate", F.median("daily_rate").over(by_song)).withColumn("rates", F.count(F.lit(1)).over(by_song))
    away = F.abs(F.col("daily_rate") - F.col("usual_rate"))
    spread = usual.withColumn("spread", F.median(away).over(by_song))
    return spread.where((F.col("rates") >= LEAST_RATES) & (away > SPREADS * F.col("spread"))).select(
        "cm_song_id",
        F.date_format("day", "yyyy-MM-dd").alias("closing_date"),
        F.date_format("before", "yyyy-MM-dd").alias("previous_date"),
        "daily_rate",
        "usual_rate",
        "spread",
        F.when(F.col("daily_rate") > F.col("usual_rate"), "rise").otherwise("fall").alias("direction"),
    )


def unusual_play_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a song gained or lost plays far beyond its usual growth."""
    return unusual_rates(plays_by_day(spark, tables_dir))


def _trends(plays: DataFrame) -> DataFrame:
    """Per song: its last day, the plays then, and the slope of a straight line through all days.

    A song seen once grows as the median song does, in proportion to its plays.
    """
    lines = plays.groupBy("cm_song_id").agg(
        F.max("day").alias("last_day"),
        F.max_by("plays", "day").alias("last_plays"),
        F.regr_slope(F.col("plays").cast("double"), F.unix_date("day")).alias("slope"),
    )
    usual = lines.agg(F.percentile_approx(F.try_divide("slope", "last_plays"), 0.5, 10_000).alias("usual"))
    slope = F.coalesce("slope", F.col("usual") * F.col("last_plays"), F.lit(0.0))
    return lines.join(F.broadcast(usual)).select("cm_song_id", "last_day", "last_plays", slope.alias("slope"))


def _expected(day: Column) -> Column:
    """Plays on ``day`` if a song of ``_trends`` goes on growing along its line."""
    return F.greatest(F.col("last_plays") + F.col("slope") * F.datediff(day, "last_day"), F.lit(0.0))


def forecast_plays(plays: DataFrame, cutoff: dt.date, target: dt.date) -> DataFrame:
    """Plays expected on ``target`` from the days up to ``cutoff``, with a range for nine songs in ten.

    The range comes from a trial: the same forecast made as long before the cutoff
    as the target lies after it, held against the last plays seen since.  The middle nine
    tenths of its relative errors give the range.  Where no trial is possible, the range
    runs from no growth to twice the growth.
    """
    known = stored(plays.where(F.col("day") <= F.lit(cutoff)), "plays-to-cutoff")
    start = F.lit(cutoff - (target - cutoff))
    seen = known.where(F.col("day") > start).groupBy("cm_song_id").agg(F.max("day").alias("on"), F.max_by("plays", "day").alias("seen"))
    trial = _trends(known.where(F.col("day") <= start)).join(seen, "cm_song_id")
    ratio = F.try_divide(F.col("seen").cast("double"), _expected(F.col("on")))
    errors = trial.agg(F.percentile_approx(ratio, [0.05, 0.95], 10_000).alias("r"))
    found = _trends(known).withColumn("forecast", _expected(F.lit(target))).join(F.broadcast(errors))
    value, last = F.col("forecast"), F.col("last_plays")
    low = F.coalesce(value * F.col("r")[0], F.least(value, last))
    high = F.coalesce(value * F.col("r")[1], 2 * value - last)
    return found.select(
        "cm_song_id",
        F.date_format("last_day", "yyyy-MM-dd").alias("last_date"),
        "last_plays",
        value.alias("forecast_plays"),
        F.greatest(F.least(low, value), F.lit(0.0)).alias("low_plays"),
        F.greatest(high, value).alias("high_plays"),
    )


def forecast_song_plays(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 5, 24), target: dt.date = dt.date(2024, 5, 31)
) -> DataFrame:
    """Every song's plays a week ahead, with the range that its true plays should fall in."""
    return forecast_plays(plays_by_day(spark, tables_dir), cutoff, target)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
WEEKLY_SONG_CHART_SQL = f"""WITH {_DAYS},
w AS (SELECT cm_song_id, date_trunc('week', day)::DATE AS week_start, max_by(plays, day) AS l, min_by(plays, day) AS f FROM days GROUP BY ALL),
g AS (SELECT week_start, cm_song_id, l - coalesce(lag(l) OVER (PARTITION BY cm_song_id ORDER BY week_start), f) AS plays_gained FROM w),
c AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays_gained DESC, cm_song_id) AS place FROM g WHERE plays_gained > 0 QUALIFY place <= 100)
SELECT c.week_start, c.place::INT AS place, c.cm_song_id, CAST(c.plays_gained AS BIGINT) AS plays_gained,
       (SELECT p.place FROM c p WHERE p.cm_song_id = c.cm_song_id AND p.week_start = c.week_start - 7)::INT AS previous_place,
       (SELECT min(p.place) FROM c p WHERE p.cm_song_id = c.cm_song_id AND p.week_start <= c.week_start)::INT AS best_place,
       (SELECT count(*) FROM c p WHERE p.cm_song_id = c.cm_song_id AND p.week_start <= c.week_start)::INT AS weeks_on_chart
FROM c"""

_MEDIAN = "(list_sort({0})[(len({0}) + 1) // 2] + list_sort({0})[len({0}) // 2 + 1]) / 2"
UNUSUAL_PLAY_JUMPS_SQL = f"""WITH {_DAYS},
s AS (SELECT cm_song_id, day, lag(day) OVER w AS p, (plays - lag(plays) OVER w) / (day - lag(day) OVER w) AS r
      FROM days WINDOW w AS (PARTITION BY cm_song_id ORDER BY day)),
l AS (SELECT cm_song_id, list(r) AS rs FROM s WHERE p IS NOT NULL GROUP BY cm_song_id HAVING count(*) >= {LEAST_RATES}),
u AS (SELECT *, {_MEDIAN.format("rs")} AS u FROM l),
d AS (SELECT *, list_transform(rs, lambda x: abs(x - u)) AS ds FROM u),
m AS (SELECT cm_song_id, u, {_MEDIAN.format("ds")} AS spread FROM d)
SELECT cm_song_id, strftime(day, '%Y-%m-%d') AS closing_date, strftime(p, '%Y-%m-%d') AS previous_date, r AS daily_rate, u AS usual_rate,
       spread, CASE WHEN r > u THEN 'rise' ELSE 'fall' END AS direction
FROM s JOIN m USING (cm_song_id) WHERE p IS NOT NULL AND abs(r - u) > {SPREADS} * spread"""
