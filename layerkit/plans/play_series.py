"""Plays per song over time, and how far platforms agree on them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.counters import is_blank, parse_grouped_int
from layerkit.operators.joins import broadcast_if_small, materialize
from layerkit.operators.transforms import range_cuts, range_of
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.analytics import PLAYS_SQL, song_plays
from layerkit.plans.layers import raw_frame, views_frame
from layerkit.sources.storage import stored


def calendar_day(text: str) -> Column:
    """The day that a ``yyyy-MM-dd`` text names, NULL for any other text."""
    return F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def plays_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cm_song_id, day and plays; closing dates that are no calendar days are left out."""
    plays = song_plays(views_frame(spark, tables_dir))
    return plays.select("cm_song_id", calendar_day("closing_date").alias("day"), "plays").where("day IS NOT NULL")


def daily_series(plays: DataFrame) -> DataFrame:
    """A row per song and day from its first to its last, gaps filled along straight lines.

    ``daily_plays`` spreads the change between two observed days evenly over the
    days between them, so that it adds up to the song's last plays minus its first.
    """
    by_song = Window.partitionBy("cm_song_id").orderBy("day")
    steps = plays.select("cm_song_id", "day", "plays", F.lag("day").over(by_song).alias("before"), F.lag("plays").over(by_song).alias("had"))
    days = F.when(F.col("before").isNull(), F.array("day")).otherwise(F.sequence(F.date_add("before", 1), "day"))
    rate = (F.col("plays") - F.col("had")) / F.datediff("day", "before")
    filled = steps.select("cm_song_id", F.explode(days).alias("on"), "day", "before", "plays", "had", rate.alias("daily_plays"))
    between = F.col("had") + F.col("daily_plays") * F.datediff("on", "before")
    observed = F.col("on") == F.col("day")
    return filled.select(
        "cm_song_id",
        F.col("on").alias("day"),
        observed.alias("observed"),
        F.when(observed, F.col("plays").cast("double")).otherwise(between).alias("plays"),
        "daily_plays",
    )


def daily_play_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's plays on every day, observed or filled in between."""
    return daily_series(plays_by_day(spark, tables_dir))


def rank_correlation(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Per group of (``by``, a, b): ``songs`` and Spearman's ``rank_correlation`` of a and b.

    Equal values share the mean of their places.  Rows with a null take no part, but
    their groups are reported.  No coefficient exists if a side has one value only.

    A group is cut into ranges of a and of b, so many tasks rank it.  Places are counted
    from the start of a range; sums per pair of ranges are then moved to the group's start.
    """
    full = F.col("a").isNotNull() & F.col("b").isNotNull()
    both = {s: F.when(full, F.col(s)) for s in "ab"}
    varied = (F.min(both["a"]) < F.max(both["a"])) & (F.min(both["b"]) < F.max(both["b"]))
    groups = materialize(pairs.groupBy(*by).agg(
        F.count_if(full).alias("songs"), varied.alias("varied"), *[range_cuts(both[s]).alias(f"cuts_{s}") for s in "ab"]
    ))
    ranked = pairs.where(full).join(broadcast_if_small(groups.where("varied")), by)
    ranked = ranked.select(*by, "a", "b", *[range_of(s, f"cuts_{s}").alias(f"range_{s}") for s in "ab"])
    for s in "ab":
        so_far = F.count(F.lit(1)).over(Window.partitionBy(*by, f"range_{s}").orderBy(s))
        equal = F.count(F.lit(1)).over(Window.partitionBy(*by, f"range_{s}", s))
        ranked = ranked.withColumn(f"place_{s}", so_far - (equal - 1) / 2)
    x, y = F.col("place_a"), F.col("place_b")
    sums = {"n": F.count(F.lit(1)), "x": F.sum(x), "y": F.sum(y), "xy": F.sum(x * y), "xx": F.sum(x * x), "yy": F.sum(y * y)}
    cells = ranked.groupBy(*by, "range_a", "range_b").agg(*[v.alias(k) for k, v in sums.items()])
    # Rows before each range, less the mean place of the group.
    before = lambda s: F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy(f"range_{s}").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mean = (F.sum("n").over(Window.partitionBy(*by)) + 1) / 2
    cells = cells.withColumns({"from_a": before("a") - mean, "from_b": before("b") - mean})
    moved = lambda p, q, x, y, xy: F.sum(F.col("n") * F.col(p) * F.col(q) + F.col(p) * F.col(y) + F.col(q) * F.col(x) + F.col(xy))
    spread = F.sqrt(moved("from_a", "from_a", "x", "x", "xx")) * F.sqrt(moved("from_b", "from_b", "y", "y", "yy"))
    found = cells.groupBy(*by).agg(F.try_divide(moved("from_a", "from_b", "x", "y", "xy"), spread).alias("rank_correlation"))
    return groups.select(*by, "songs").join(found, by, "left")


def platform_rank_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and two platforms: do they agree on which songs are played most?"""
    platforms = sorted((platform, raw) for _, raw, _, platform in songs.COUNTED_PLATFORMS)
    figure = lambda raw: F.when(~is_blank(raw), parse_grouped_int(raw, label=raw))
    keyed = raw_frame(spark, tables_dir).where(F.col(songs.RAW_KEY).isNotNull())
    figures = stored(keyed.groupBy("closing_date", songs.RAW_KEY).agg(*[F.max(figure(raw)).alias(p) for p, raw in platforms]), "song-figures")
    pairs = [
        F.struct(F.lit(x).alias("platform_a"), F.lit(y).alias("platform_b"), F.col(x).alias("a"), F.col(y).alias("b"))
        for (x, _), (y, _) in combinations(platforms, 2)
    ]
    return rank_correlation(figures.select("closing_date", F.inline(F.array(*pairs))), ["closing_date", "platform_a", "platform_b"])


# Cross-check SQL (DuckDB, feed tables registered as views by name).
_DAYS = f"""{S.VIEWS}, {PLAYS_SQL},
days AS (SELECT cm_song_id, TRY_CAST(closing_date AS DATE) AS day, plays FROM plays
         WHERE regexp_full_match(closing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(closing_date AS DATE) IS NOT NULL)"""

DAILY_PLAY_SERIES_SQL = f"""WITH {_DAYS},
s AS (SELECT *, lag(day) OVER w AS p, lag(plays) OVER w AS had FROM days WINDOW w AS (PARTITION BY cm_song_id ORDER BY day)),
f AS (SELECT *, unnest(generate_series(coalesce(p + 1, day)::DATE, day, INTERVAL 1 DAY))::DATE AS d FROM s)
SELECT cm_song_id, d AS day, d = day AS observed,
       CASE WHEN d = day THEN plays::DOUBLE ELSE had + (plays - had) / (day - p) * (d - p) END AS plays, (plays - had) / (day - p) AS daily_plays
FROM f"""

_FIGURES = ", ".join(
    f"max(CASE WHEN {raw} IS NULL OR regexp_full_match({raw}, '[ \\t\\r\\n]*') THEN NULL ELSE {S.counter(raw)} END) AS {p}"
    for _, raw, _, p in songs.COUNTED_PLATFORMS
)
_PAIRS = " UNION ALL ".join(
    f"SELECT closing_date, '{a}' AS platform_a, '{b}' AS platform_b, {a} AS a, {b} AS b FROM fig"
    for a, b in combinations(sorted(p for *_, p in songs.COUNTED_PLATFORMS), 2)
)
PLATFORM_RANK_AGREEMENT_SQL = f"""WITH {S.RAW},
fig AS (SELECT closing_date, cr_isrc_id, {_FIGURES} FROM raw WHERE cr_isrc_id IS NOT NULL GROUP BY closing_date, cr_isrc_id),
pairs AS ({_PAIRS}),
r AS (SELECT *, rank() OVER (PARTITION BY closing_date, platform_a, platform_b ORDER BY a)
                + (count(*) OVER (PARTITION BY closing_date, platform_a, platform_b, a) - 1) / 2 AS ra,
             rank() OVER (PARTITION BY closing_date, platform_a, platform_b ORDER BY b)
                + (count(*) OVER (PARTITION BY closing_date, platform_a, platform_b, b) - 1) / 2 AS rb
      FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
c AS (SELECT closing_date, platform_a, platform_b, count(*) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(ra, rb) END AS c
      FROM r GROUP BY ALL)
SELECT p.closing_date, p.platform_a, p.platform_b, CAST(coalesce(n, 0) AS BIGINT) AS songs, c AS rank_correlation
FROM (SELECT DISTINCT closing_date, platform_a, platform_b FROM pairs) p LEFT JOIN c USING (closing_date, platform_a, platform_b)"""
