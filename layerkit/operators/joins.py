"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor.  Metadata tables
# (one row per delivered file, per run or per partition) stay far below it.
DEFAULT_BROADCAST_ROWS = 200_000
# Largest planner size estimate accepted without counting rows.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (no job runs).

    Without cost-based statistics the estimate is an upper bound: filters and
    aggregates keep their input's size and joins multiply their inputs'.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(
    df: DataFrame,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    The planner's upper-bound estimate is checked first (no job).  When that
    bound is too loose, for a frame derived from a large table or read from a
    checkpoint, at most ``max_rows + 1`` rows are counted; callers
    materialise expensive frames first (``materialize``) so the count is
    cheap.  Beyond both bounds the frame is returned unhinted and Spark plans
    a shuffle join (sort-merge, with adaptive skew splitting) instead.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small derived tables (one row per delivery, run or partition) that
    several later steps join with.
    """
    from layerkit.sources.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
