"""Table contracts: declared columns, conformance, required columns and drift.

A contract is a list of column declarations (name, 1-based position, Spark
type name, required, key and partition flags), kept as rows of a
``table_contracts`` table.  Contracts are schema metadata, a few rows per
table, so they are read to the driver; the data they govern never is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class ColumnContract:
    name: str
    position: int
    data_type: str
    required: bool = False
    is_key: bool = False
    is_partition: bool = False


class ContractError(ValueError):
    """A table does not meet its contract."""


def load_contracts(contracts: DataFrame) -> dict[str, list[ColumnContract]]:
    """Contract rows -> {table: columns in position order}; copies collapse to one."""
    rows = (
        contracts.select("contract_table", "column_name", "position", "data_type", "required", "is_key", "is_partition")
        .distinct()
        .collect()
    )
    out: dict[str, list[ColumnContract]] = {}
    for r in rows:
        out.setdefault(r["contract_table"], []).append(
            ColumnContract(r["column_name"], int(r["position"]), r["data_type"], bool(r["required"]), bool(r["is_key"]), bool(r["is_partition"]))
        )
    return {t: sorted(cols, key=lambda c: c.position) for t, cols in out.items()}


def spark_type(name: str) -> DataType:
    return _parse_datatype_string(name)


def contract_schema(columns: list[ColumnContract]) -> StructType:
    """The Spark schema a contract declares (required columns non-nullable)."""
    return StructType([StructField(c.name, spark_type(c.data_type), not c.required) for c in columns])


def conform_to_contract(df: DataFrame, columns: list[ColumnContract]) -> DataFrame:
    """Bring a table to its contract: names, types and order; extra columns dropped.

    Every missing column is named in one ``ContractError``.  Casting an
    already conforming table changes nothing, so conforming is idempotent.
    """
    missing = [c.name for c in columns if c.name not in df.columns]
    if missing:
        raise ContractError(f"missing contract columns: {', '.join(missing)}")
    return df.select(*[F.col(c.name).cast(spark_type(c.data_type)).alias(c.name) for c in columns])


def required_column_nulls(df: DataFrame, table: str, columns: list[ColumnContract]) -> DataFrame:
    """One row per required column: NULL count and passed, from one aggregate."""
    required = [c for c in columns if c.required]
    missing = [c.name for c in required if c.name not in df.columns]
    if missing:
        raise ContractError(f"{table}: required columns missing: {', '.join(missing)}")
    if not required:
        return df.sparkSession.createDataFrame([], "contract_table string, column_name string, violations bigint, passed boolean")
    wide = df.agg(*[F.count_if(F.col(c.name).isNull()).alias(c.name) for c in required])
    rows = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("violations")) for c in required])
    return wide.select(F.explode(rows).alias("_r")).select(
        F.lit(table).alias("contract_table"),
        "_r.column_name",
        F.col("_r.violations").cast("long").alias("violations"),
        (F.col("_r.violations") == 0).alias("passed"),
    )


def actual_columns(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A table's actual columns (name, Spark type name, 1-based position) as rows."""
    rows = [(table, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "contract_table string, column_name string, actual_type string, actual_position int")


def drift_report(contract_rows: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare declared and actual columns: missing, extra, type or position mismatch, ok."""
    declared = contract_rows.select(
        "contract_table",
        "column_name",
        F.col("data_type").alias("contract_type"),
        F.col("position").cast("int").alias("contract_position"),
    ).distinct()
    joined = declared.join(actual, ["contract_table", "column_name"], "full_outer")
    status = (
        F.when(F.col("actual_type").isNull(), F.lit("missing"))
        .when(F.col("contract_type").isNull(), F.lit("extra"))
        .when(F.col("contract_type") != F.col("actual_type"), F.lit("type_mismatch"))
        .when(F.col("contract_position") != F.col("actual_position"), F.lit("position_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "contract_table", "column_name", "contract_type", "actual_type", "contract_position", "actual_position", status.alias("status")
    )
