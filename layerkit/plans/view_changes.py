"""What each load run changed in the views table, for systems that keep a copy of it.

Every views run replaces a whole partition, yet most of its rows stay as they were.
The change table names only the contents whose number of copies changed, so a
reader that adds them up holds the same rows as the views table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import broadcast_if_small
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.runs import _RESOLVED, resolve_runs
from layerkit.sources import feed
from layerkit.sources.storage import committed_versions, new_workspace

CONTENT = [c for c in songs.VIEWS_COLUMNS if c not in ("closing_date", "audit_date")]
_RUNS = "run_id bigint, run_date string, delivery_id bigint, previous_delivery_id bigint"


def partition_changes(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """Rows that the partition of each run gained or lost, by content.

    ``runs`` names the delivery behind the partition after and before each run.  The
    contents of a delivery are counted once, however many runs loaded it.
    """
    sides = F.array(
        F.struct("delivery_id", F.lit(1).alias("sign")), F.struct(F.col("previous_delivery_id").alias("delivery_id"), F.lit(-1).alias("sign"))
    )
    signed = broadcast_if_small(runs.select("run_id", F.col("run_date").alias("closing_date"), F.inline(sides)).where("delivery_id IS NOT NULL"))
    lines = feed.lines_of(feed.song_feed(spark, tables_dir), signed)
    # The delivery stands in for the closing date while contents are counted.
    views = songs.build_views(songs.build_raw(lines, run_date=F.col("delivery_id"))).withColumnRenamed("closing_date", "delivery_id")
    copies = views.groupBy("delivery_id", *CONTENT).agg(F.count(F.lit(1)).alias("copies"))
    changes = copies.join(signed, "delivery_id").groupBy("run_id", "closing_date", *CONTENT)
    return changes.agg(F.sum(F.col("copies") * F.col("sign")).alias("copies_change")).where("copies_change <> 0")


def _published(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(*[f"{root}/v={v}" for v in versions]) if versions else None


def publish_changes(spark: SparkSession, tables_dir: str, root: str, runs_at_once: int = 50) -> int:
    """Append the changes of all runs not yet published to the table at ``root``; return their number.

    Runs go in the order in which they started, ``runs_at_once`` to a version of the
    table.  A version holds one more row for each of its runs, without content, that marks
    it as published.  Both count only once the version is whole, so a job that stops
    at any point goes on where it left off.  A run that turns up with a start
    before published ones of its date is refused, as those would have other changes.
    """
    order = Window.partitionBy("run_date").orderBy("requested_at", "run_id")
    written = resolve_runs(spark, tables_dir).where("job = 'views' AND outcome = 'written'")
    written = written.withColumn("previous_delivery_id", F.lag("source_delivery").over(order))
    runs = written.select("requested_at", "run_id", "run_date", F.col("source_delivery").alias("delivery_id"), "previous_delivery_id").collect()
    before = _published(spark, root)
    done = set() if before is None else {r["run_id"] for r in before.where("copies_change = 0").select("run_id").collect()}
    runs.sort(key=lambda r: (r["requested_at"], r["run_id"]))
    pending, open_dates = [], set()
    for run in runs:
        if run["run_id"] not in done:
            pending.append(tuple(run)[1:])
            open_dates.add(run["run_date"])
        elif run["run_date"] in open_dates:
            raise ValueError(f"run {run['run_id']} was published before an earlier run of {run['run_date']}")
    versions = committed_versions(spark, root)
    following = versions[-1] + 1 if versions else 0
    for number, start in enumerate(range(0, len(pending), runs_at_once), following):
        batch = spark.createDataFrame(pending[start : start + runs_at_once], _RUNS)
        changed = partition_changes(spark, tables_dir, batch.where("NOT delivery_id <=> previous_delivery_id"))
        marks = batch.select("run_id", F.col("run_date").alias("closing_date"), F.lit(0).cast("long").alias("copies_change"))
        changed.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{root}/v={number}")
    return len(pending)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All published changes: run, closing date, content and the change in its copies."""
    found = _published(spark, root)
    if found is None:
        return spark.createDataFrame([], songs.VIEWS_SCHEMA).select(F.lit(0).cast("long").alias("run_id"), "closing_date", *CONTENT, F.lit(0).cast("long").alias("copies_change"))
    return found.where("copies_change <> 0").select("run_id", "closing_date", *CONTENT, "copies_change")


def publish_views_changes(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each views run changed in the views table, published and read back."""
    root = (warehouse or new_workspace(spark, "views_changes")) + "/views_changes"
    publish_changes(spark, tables_dir, root)
    return read_changes(spark, root)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
_CONTENT_SQL = ", ".join(f"{S.counter(f)} AS {v}" for f, _, v, _ in songs.COUNTED_PLATFORMS)
PUBLISH_VIEWS_CHANGES_SQL = f"""WITH {_RESOLVED},
r AS (SELECT run_id, run_date, src, lag(src) OVER (PARTITION BY run_date ORDER BY requested_at, run_id) AS prev
      FROM resolved WHERE job = 'views' AND outcome = 'written'),
l AS (SELECT delivery_id, nullif(isrc, '') AS cm_song_id, nullif(all_time_rank, '') AS cm_gloval_rank, {S.line_total()} AS cm_total_views,
             {_CONTENT_SQL} FROM song_feed),
x AS (SELECT r.run_id, r.run_date AS closing_date, l.*, 1 AS n FROM r JOIN l ON l.delivery_id = r.src
      UNION ALL SELECT r.run_id, r.run_date, l.*, -1 FROM r JOIN l ON l.delivery_id = r.prev)
SELECT run_id, closing_date, {", ".join(CONTENT)}, CAST(sum(n) AS BIGINT) AS copies_change
FROM x GROUP BY ALL HAVING sum(n) <> 0"""
