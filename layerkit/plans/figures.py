"""Every platform figure of the feed: a third master table, and drift between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.counters import is_blank, parse_grouped_int
from layerkit.operators.joins import broadcast_if_small, materialize
from layerkit.operators.transforms import RANGES, range_cuts, range_of
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AUDIT_AT
from layerkit.plans.layers import _stored_raw
from layerkit.sources import feed
from layerkit.sources.files import read_parquet, table_exists, write_parquet
from layerkit.sources.storage import stored

# Raw-layer names of the platform figures, in file order.
RAW_FIGURES = [raw for _, column, raw in songs.STAGING_LAYOUT if column in songs.PLATFORM_FIGURES]
FIGURES_SCHEMA = "cm_song_id string, cm_figure string, cm_value bigint, closing_date string, audit_date timestamp"
REJECTED_SCHEMA = "cm_song_id string, cm_figure string, value string, closing_date string, audit_date timestamp"


def figure_rows(rows: DataFrame, names: dict[str, str], *keep: str | Column) -> DataFrame:
    """A row per input row and column of ``names`` that carries a figure.

    ``figure`` is the column's name in ``names``, ``text`` the figure as it stands and
    ``value`` its number, NULL if it doesn't parse.  Blank figures have no row.
    """
    one = lambda c: F.struct(F.lit(names[c]).alias("figure"), F.col(c).alias("text"))
    texts = rows.select(*keep, F.inline(F.array(*[one(c) for c in names]))).where(~is_blank("text"))
    # Exploding the one value keeps later filters on it from parsing the text again.
    return texts.select("*", F.explode(F.array(parse_grouped_int("text", on_error="null"))).alias("value"))


def figure_balance(raw: DataFrame) -> DataFrame:
    """Per closing date and figure: raw rows, and how many have a number, a text that is none, or nothing."""
    # 0: nothing, 1: a text that is no number, 2: a number.
    state = F.when(is_blank("text"), 0).when(parse_grouped_int("text", on_error="null").isNull(), 1).otherwise(2)
    one = lambda c: F.struct(F.lit(c.removeprefix("cr_")).alias("cm_figure"), F.col(c).alias("text"))
    texts = raw.select("closing_date", F.inline(F.array(*[one(c) for c in RAW_FIGURES])))
    states = texts.select("closing_date", "cm_figure", F.explode(F.array(state)).alias("state"))
    return states.groupBy("closing_date", "cm_figure").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("state") == 2).alias("loaded"),
        F.count_if(F.col("state") == 1).alias("rejected"),
        F.count_if(F.col("state") == 0).alias("missing"),
    )


def _replace_dates(df: DataFrame, path: str, emptied: list[str]) -> None:
    """Replace the partitions in ``df``, and leave those of the ``emptied`` dates without rows."""
    write_parquet(df, path)
    escape = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for partition in [f"{path}/closing_date={escape(date)}" for date in emptied]:
        if table_exists(df.sparkSession, partition):
            df.drop("closing_date").limit(0).write.mode("overwrite").parquet(partition)


def load_figures(raw: DataFrame, warehouse: str, audit_at=DEFAULT_AUDIT_AT) -> DataFrame:
    """Write the figures of ``raw`` and those that don't parse; return the balance per date and figure.

    ``figures`` and ``rejected_figures`` are Parquet tables partitioned by closing
    date.  Only the dates in ``raw`` are replaced, also where a date now has no such rows.
    """
    columns = lambda value: ["cm_song_id", F.col("figure").alias("cm_figure"), value, "closing_date", songs.stamp(audit_at).alias("audit_date")]
    balance = materialize(figure_balance(raw))
    counts = balance.collect()
    dates = {r["closing_date"] for r in counts}

    def replace(side: str, path: str, where: str, value: Column) -> None:
        """Write one side of the rows, read from the dates and figures that the balance finds to have any."""
        having = {r["closing_date"] for r in counts if r[side]}
        names = {c: c.removeprefix("cr_") for c in RAW_FIGURES if any(r[side] and r["cm_figure"] == c.removeprefix("cr_") for r in counts)}
        found = raw.where(F.col("closing_date").isin(sorted(having))) if having < dates else raw
        rows = figure_rows(found, names or {RAW_FIGURES[0]: ""}, F.col(songs.RAW_KEY).alias("cm_song_id"), "closing_date").where(where)
        _replace_dates((rows if names else rows.limit(0)).select(*columns(value)), f"{warehouse}/{path}", sorted(dates - having))

    replace("loaded", "figures", "value IS NOT NULL", F.col("value").alias("cm_value"))
    replace("rejected", "rejected_figures", "value IS NULL", F.col("text").alias("value"))
    return balance


def build_figures_layer(spark: SparkSession, tables_dir: str, audit_at=DEFAULT_AUDIT_AT, warehouse: str | None = None) -> DataFrame:
    """The third master table: one row per song, closing date and platform figure.

    Built from the stored raw table, which is loaded first if the warehouse has none.
    """
    base, raw = _stored_raw(spark, tables_dir, audit_at, warehouse)
    load_figures(raw, base, audit_at)
    schema = spark.createDataFrame([], FIGURES_SCHEMA).schema
    return read_parquet(spark, f"{base}/figures", schema).select(*schema.fieldNames())


def distribution_distances(values: DataFrame, files: DataFrame) -> DataFrame:
    """How far the values of each file lie from those of the file before it.

    ``values`` has delivery_id, column_name, value and their count ``n``; ``files``
    delivery_id, previous_delivery_id and next_delivery_id.  The distance is the
    largest gap between the two cumulative distributions (Kolmogorov-Smirnov).

    Each column of two files is cut into ranges, so that none is sorted in one task.
    A range gives its counts and the two places where the gap, counted from its
    start, is largest and smallest; one of them holds its largest gap in all.
    """
    by = ["file", "column_name"]
    own = materialize(values.groupBy("delivery_id", "column_name").agg(F.sum("n").alias("count"), range_cuts("value").alias("cuts")))
    now = own.join(files, "delivery_id").select(F.col("delivery_id").alias("file"), "column_name", F.col("count").alias("value_count"), "cuts")
    was = own.join(files, "delivery_id").where("next_delivery_id IS NOT NULL").select(
        F.col("next_delivery_id").alias("file"), "column_name", F.col("count").alias("previous_value_count"), F.col("cuts").alias("previous_cuts")
    )
    totals = materialize(now.join(was, by, "full").na.fill(0, ["value_count", "previous_value_count"]))
    compared = totals.where("value_count > 0 AND previous_value_count > 0").select(
        *by, "value_count", "previous_value_count", F.array_sort(F.array_distinct(F.concat("cuts", "previous_cuts"))).alias("cuts")
    )
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("delivery_id").alias("file"), F.col("n").alias("now"), none.alias("was")),
        F.struct(F.col("next_delivery_id").alias("file"), none.alias("now"), F.col("n").alias("was")),
    )
    both = values.join(broadcast_if_small(files), "delivery_id").select("column_name", "value", F.inline(sides))
    dealt = both.join(broadcast_if_small(compared), by).withColumn("range", range_of("value", "cuts", 2 * (RANGES - 1))).drop("cuts")
    # Equal values are counted together.
    so_far = Window.partitionBy(*by, "range").orderBy("value")
    running = dealt.withColumns({"now": F.sum("now").over(so_far), "was": F.sum("was").over(so_far)})
    gap = lambda now, was: F.col(now) / F.col("value_count") - F.col(was) / F.col("previous_value_count")
    place = F.struct(gap("now", "was").alias("gap"), "now", "was")
    # Grouped by the window's own columns, the rows keep their order and are not sorted again.
    ranges = running.groupBy(*by, "range").agg(
        *[F.first(c).alias(c) for c in ("value_count", "previous_value_count")],
        F.max("now").alias("all_now"), F.max("was").alias("all_was"), F.array(F.max(place), F.min(place)).alias("places"),
    )
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{side}_before": F.coalesce(F.sum(f"all_{side}").over(earlier), none) for side in ("now", "was")}
    ends = ranges.withColumns(before).select("*", F.inline("places"))
    ends = ends.withColumns({side: F.col(side) + F.col(f"{side}_before") for side in ("now", "was")})
    distances = ends.groupBy(*by).agg(F.max(F.abs(gap("now", "was"))).alias("distance"))
    return totals.drop("cuts", "previous_cuts").join(distances, by, "left")


def figure_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and figure: the distance of its values to the previous file's."""
    lines = feed.song_feed(spark, tables_dir)
    arrivals = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "received_at")
    arrivals = materialize(arrivals.join(lines.select("delivery_id").distinct(), "delivery_id", "left_semi"))
    # One row per delivered file: small enough to be ordered in one task.
    order = Window.orderBy("received_at", "delivery_id")
    neighbours = [F.lag("delivery_id").over(order).alias("previous_delivery_id"), F.lead("delivery_id").over(order).alias("next_delivery_id")]
    files = materialize(arrivals.select("delivery_id", *neighbours))
    figures = figure_rows(lines, {c: c for c in songs.PLATFORM_FIGURES}, "delivery_id").where("value IS NOT NULL")
    values = figures.groupBy("delivery_id", F.col("figure").alias("column_name"), "value").agg(F.count(F.lit(1)).alias("n"))
    values = stored(values, "figure-values")
    found = distribution_distances(values, files).withColumnRenamed("file", "delivery_id")
    names = F.explode(F.array(*[F.lit(c) for c in songs.PLATFORM_FIGURES])).alias("column_name")
    reported = files.where("previous_delivery_id IS NOT NULL").select("delivery_id", names, "previous_delivery_id")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return reported.join(found, ["delivery_id", "column_name"], "left").select(
        "delivery_id", "column_name", "previous_delivery_id", count("value_count"), count("previous_value_count"), "distance"
    )


# Cross-check SQL (DuckDB, feed tables registered as views by name).
def _values(columns: dict[str, str], source: str, *keep: str) -> str:
    """A row per figure whose value parses."""
    return " UNION ALL ".join(
        f"SELECT {', '.join(keep)}, '{name}' AS figure, {S.counter(c)} AS value FROM {source} "
        f"WHERE NOT regexp_full_match({c}, '[ \\t\\r\\n]*') AND {S.counter(c)} IS NOT NULL"
        for c, name in columns.items()
    )


BUILD_FIGURES_LAYER_SQL = f"""WITH {S.RAW},
f AS ({_values({c: c.removeprefix("cr_") for c in RAW_FIGURES}, "raw", "cr_isrc_id", "closing_date")})
SELECT cr_isrc_id AS cm_song_id, figure AS cm_figure, value AS cm_value, closing_date, {S.AUDIT_AT} AS audit_date FROM f"""

FIGURE_DISTRIBUTION_DRIFT_SQL = f"""WITH files AS (
  SELECT delivery_id, lag(delivery_id) OVER (ORDER BY received_at, delivery_id) AS prev
  FROM feed_deliveries WHERE delivery_id IN (SELECT delivery_id FROM song_feed)),
v AS ({_values({c: c for c in songs.PLATFORM_FIGURES}, "song_feed", "delivery_id")}),
sides AS (SELECT f.delivery_id, figure, value, 1 AS now, 0 AS was FROM files f JOIN v ON v.delivery_id = f.delivery_id
         UNION ALL SELECT f.delivery_id, figure, value, 0, 1 FROM files f JOIN v ON v.delivery_id = f.prev),
c AS (SELECT delivery_id, figure, sum(sum(now)) OVER (w ORDER BY value) AS rn, sum(sum(was)) OVER (w ORDER BY value) AS rw,
             sum(sum(now)) OVER w AS n, sum(sum(was)) OVER w AS m
      FROM sides GROUP BY delivery_id, figure, value WINDOW w AS (PARTITION BY delivery_id, figure)),
d AS (SELECT delivery_id, figure, any_value(n) AS n, any_value(m) AS m, max(abs(rn / nullif(n, 0) - rw / nullif(m, 0))) AS distance
      FROM c GROUP BY delivery_id, figure)
SELECT f.delivery_id, x.column_name, f.prev AS previous_delivery_id, CAST(coalesce(d.n, 0) AS BIGINT) AS value_count,
       CAST(coalesce(d.m, 0) AS BIGINT) AS previous_value_count, d.distance
FROM files f CROSS JOIN (SELECT unnest({list(songs.PLATFORM_FIGURES)}) AS column_name) x
LEFT JOIN d ON d.delivery_id = f.delivery_id AND d.figure = x.column_name WHERE f.prev IS NOT NULL"""
