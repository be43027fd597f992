"""General DataFrame operators: projection, stamping, dedup, frequencies and ranking.

Ranking never puts a whole group into one task: top-n keeps a partial top-n
per map task before the shuffle, and full positions inside a group use range
partitioning plus per-block offsets, so one group holding a third of all
rows still spreads over every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import broadcast_if_small
from layerkit.sources.storage import ensure_checkpoint_dir


def map_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns ``source -> target`` in one select; names may contain spaces."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in pairs])


def project_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns, in that order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def filter_not_null(df: DataFrame, keys: Iterable[str], empty_is_null: bool = False) -> DataFrame:
    """Drop rows whose key is NULL (and, optionally, the empty string).

    Whitespace-only, padded and lower-case keys are kept as they are.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
        if empty_is_null:
            cond = cond & (F.col(k) != F.lit(""))
    return df.where(cond)


def stamp_closing_date(df: DataFrame, run_date: str, column: str = "closing_date") -> DataFrame:
    """Add the run date as a constant string column."""
    return df.withColumn(column, F.lit(run_date))


def stamp_audit_date(df: DataFrame, at=None, column: str = "audit_date") -> DataFrame:
    """Add the load time: the query's clock, or ``at`` when pinned."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def row_count(df: DataFrame) -> DataFrame:
    """Exact row count as a one-row frame (partial then final aggregation)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key.

    Without ``order_by`` the survivor is arbitrary (``dropDuplicates``).  With
    it, the row with the smallest ``order_by`` values survives, chosen by an
    aggregate (``min_by`` over a struct) so a hot key is reduced map-side
    instead of being sorted in one task.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def key_frequencies(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per key, counted before any deduplication so repeats are named."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def sort_by_frequency(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key counts ordered by count descending, ties by key ascending."""
    return df.orderBy(F.desc(count_col), *[F.asc(k) for k in keys])


def top_keys(df: DataFrame, keys: Sequence[str], n: int = 20, count_col: str = "count") -> DataFrame:
    """The ``n`` most frequent keys of the whole frame (ordered take, no global sort)."""
    return sort_by_frequency(key_frequencies(df, keys, count_col), keys, count_col).limit(n)


def _salt(cols: Sequence[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


# Largest n for which Spark applies a partial per-partition limit before the
# shuffle of a ranking window (spark.sql.optimizer.windowGroupLimitThreshold).
PARTIAL_LIMIT_MAX_N = 1000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
    salt_cols: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, with their 1-based place.

    For small ``n`` one ranking window suffices: the optimizer keeps only the
    best ``n`` rows of each group in every map task before the shuffle, so a
    group's final task sees at most ``n`` rows per map task.  For larger ``n``
    (or when ``buckets`` is given) a salted first phase keeps the best ``n``
    of each (group, salt) bucket, the salt hashing ``salt_cols``.  ``order``
    must be a total order within a group for stable places.
    """
    candidates = df
    if n > PARTIAL_LIMIT_MAX_N or buckets:
        spark = df.sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        salt_cols = list(salt_cols or [c for c in df.columns if c not in group_cols])
        salted = df.withColumn("_salt", _salt([F.col(c) for c in salt_cols], buckets))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
) -> DataFrame:
    """Distinct 1-based positions of every row within its group in ``order``.

    The rows are range-partitioned on (group, order) and numbered in that
    order, so a huge group spans many tasks.  Each task's block of a group
    then learns its offset from a small per-block count table.  The numbered
    rows are checkpointed to the shared folder so the numbering is fixed even
    if a task is recomputed.  ``order`` must be total within a group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(c).asc() for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(parts, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = numbered.groupBy(*group_cols, "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = numbered.join(broadcast_if_small(blocks.select(*group_cols, "_block", "_first", "_before")), [*group_cols, "_block"])
    pos = (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("long")
    return joined.withColumn(position_col, pos).drop("_block", "_id", "_first", "_before")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], sum_cols: Sequence[str]) -> DataFrame:
    """Replace ``sum_cols`` by their running totals within each group, in ascending order.

    Rows are range-partitioned on (group, order), so a huge group spans many
    tasks; each task's block of a group starts from the totals of the blocks
    before it.  Group columns must not be NULL, and the order must be total.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *group_cols, *order_cols).withColumn("_block", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy(*group_cols, "_block").agg(*[F.sum(c).alias(f"_{c}") for c in sum_cols])
    before = blocks.select(*group_cols, "_block", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sum_cols])
    so_far = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) + F.col(f"_{c}") for c in sum_cols}
    joined = dealt.join(broadcast_if_small(before), [*group_cols, "_block"])
    return joined.select(*[totals[c].alias(c) if c in totals else F.col(c) for c in df.columns])


# Ranges into which a group's values are cut for ordered work.
RANGES = 16


def range_cuts(value: Column | str) -> Column:
    """Aggregate: the values that cut a group into about ``RANGES`` ranges of equal size."""
    return F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 100 * RANGES)


def range_of(value: Column | str, cuts: Column | str, most: int = RANGES - 1) -> Column:
    """The range of a value: how many of at most ``most`` cuts are not above it.  Equal values share a range."""
    value = F.col(value) if isinstance(value, str) else value
    return sum((F.coalesce(F.get(cuts, F.lit(i)) <= value, F.lit(False)).cast("int") for i in range(most)), F.lit(0))
