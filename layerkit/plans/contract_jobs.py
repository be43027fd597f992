"""Contract checks of the four layers against ``table_contracts``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from layerkit.functions.text import empty_to_null
from layerkit.operators import contracts as C
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AS_OF, DEFAULT_AUDIT_AT
from layerkit.plans.layers import main_frame, raw_frame, views_frame, write_layer
from layerkit.sources import feed
from layerkit.sources.files import read_parquet
from layerkit.sources.storage import new_workspace


def staging_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging as loaded: current files' business columns, empty fields as NULL."""
    lines = feed.current_lines(spark, tables_dir)
    return lines.select(*[empty_to_null(c).alias(c) for c in songs.FEED_COLUMNS])


def layer_frames(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, audit_at=DEFAULT_AUDIT_AT) -> dict[str, DataFrame]:
    return {
        "staging": staging_frame(spark, tables_dir),
        "raw": raw_frame(spark, tables_dir, audit_at),
        "main": main_frame(spark, tables_dir, as_of, audit_at),
        "views": views_frame(spark, tables_dir, audit_at),
    }


def conform_to_contract(spark: SparkSession, tables_dir: str, table: str = "views", warehouse: str | None = None) -> DataFrame:
    """Write the views layer, read it back as stored, and conform it to its contract.

    Reading without a schema lets Spark discover ``closing_date`` as a date and
    move it last; conforming restores the declared names, types and order.
    """
    contract = C.load_contracts(feed.table_contracts(spark, tables_dir))[table]
    path = (warehouse or new_workspace(spark, "conform_to_contract")) + "/" + table
    write_layer(views_frame(spark, tables_dir), table, path)
    stored = read_parquet(spark, path)
    return C.conform_to_contract(stored, contract)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in every required column of staging, raw, main and views."""
    contracts = C.load_contracts(feed.table_contracts(spark, tables_dir))
    frames = layer_frames(spark, tables_dir)
    parts = [C.required_column_nulls(frames[t], t, contracts[t]) for t in ("staging", "raw", "main", "views") if t in contracts]
    return reduce(DataFrame.unionByName, parts)


def contract_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared versus actual columns of every layer (schemas only, no data scan)."""
    contract_rows = feed.table_contracts(spark, tables_dir)
    frames = layer_frames(spark, tables_dir)
    # The feed as stored, without the stamps of its delivery: types, order and further columns are what is compared.
    frames["staging"] = feed.read_table(spark, tables_dir, "song_feed").drop("run_date", "delivery_id", "received_at")
    actual = reduce(
        DataFrame.unionByName,
        [C.actual_columns(spark, t, frames[t].schema) for t in ("staging", "raw", "main", "views")],
    )
    return C.drift_report(contract_rows, actual)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
CONFORM_TO_CONTRACT_SQL = f"WITH {S.VIEWS} SELECT * FROM views"

_STAGING_NULLABLE = ", ".join(f"nullif({c}, '') AS {c}" for c in songs.FEED_COLUMNS)


def _null_counts(table: str, source: str, columns: list[str]) -> str:
    cast = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    return (
        f"SELECT '{table}' AS contract_table, column_name, count(*) FILTER (WHERE value IS NULL) AS violations "
        f"FROM (SELECT {cast} FROM {source}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(columns)})) "
        f"GROUP BY column_name"
    )


CHECK_REQUIRED_COLUMNS_SQL = f"""WITH {S.VIEWS_AND_MAIN},
staging AS (SELECT {_STAGING_NULLABLE} FROM cur_lines),
nulls AS ({_null_counts('staging', 'staging', songs.FEED_COLUMNS)} UNION ALL {_null_counts('raw', 'raw', songs.RAW_COLUMNS)}
          UNION ALL {_null_counts('main', 'main', songs.MAIN_COLUMNS)} UNION ALL {_null_counts('views', 'views', songs.VIEWS_COLUMNS)})
SELECT DISTINCT c.contract_table, c.column_name, CAST(n.violations AS BIGINT) AS violations, n.violations = 0 AS passed
FROM table_contracts c JOIN nulls n ON n.contract_table = c.contract_table AND n.column_name = c.column_name
WHERE c.required"""
