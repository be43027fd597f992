"""Readers and writers for the three storage formats of the layers.

* Staging: comma-separated files with a header, read as all-string columns
  bound by header name.
* Raw: Avro, partitioned by ``closing_date``.
* Master: Parquet, partitioned by ``closing_date``.

Partitioned tables are always read with an explicit schema so the partition
column keeps its declared string type (discovery would turn ``2024-06-01``
into a date).  Writes default to dynamic partition overwrite: only the
partitions present in the written frame are replaced.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark's built-in Avro data source, addressed by class name because the short
# name "avro" is only registered when the external avro package is loaded.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
PARTITION_COLUMN = "closing_date"
# A delivered file is named song_data_<run date>.csv.
STAGING_PREFIX, STAGING_SUFFIX = "song_data_", ".csv"


def read_csv(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Read delimited text with a header; every column is a string, empty fields NULL."""
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read delimited text with a header and column types inferred from the values.

    Inference needs an extra pass over the file and can merge distinct keys
    (``007`` and ``7`` both become the integer 7), so gates run on the
    all-string frame that is actually loaded; this reader is for exploration.
    """
    reader = spark.read.option("header", True).option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan an Avro table, discovering its partitions; pass ``schema`` to pin types."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table, discovering its partitions; pass ``schema`` to pin types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _write(df: DataFrame, fmt: str, path: str, partition_by, mode: str) -> None:
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.save(path)


def write_avro(df: DataFrame, path: str, partition_by=PARTITION_COLUMN, mode: str = "replace_partitions") -> None:
    """Write Avro, one directory per partition value.

    ``mode="replace_partitions"`` (the default) replaces only the partitions
    present in ``df``; any Spark save mode (``errorifexists``, ``append``...)
    can be passed instead.  An empty frame replaces nothing.
    """
    _write(df, AVRO_FORMAT, path, partition_by, mode)


def write_parquet(df: DataFrame, path: str, partition_by=PARTITION_COLUMN, mode: str = "replace_partitions") -> None:
    """Write Parquet, one directory per partition value; modes as in ``write_avro``."""
    _write(df, "parquet", path, partition_by, mode)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the table's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_staging(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """A staging file as all-string lines with the feed's column names, bound by header.

    Quoted fields may contain the separator, doubled quotes and line breaks.
    """
    from layerkit.plans.songs import staging_from_csv

    opts = {"escape": '"', "multiLine": True}
    opts.update(options)
    return staging_from_csv(read_csv(spark, path, sep=sep, **opts))


def staging_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Run date -> path of every ``song_data_<run date>.csv`` in ``folder``.

    Such a path may be a file, or a folder of parts that are read side by side.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{STAGING_PREFIX}*{STAGING_SUFFIX}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    return {p.getName()[len(STAGING_PREFIX) : -len(STAGING_SUFFIX)]: p.toString() for p in paths}


def split_line(line: Column | str, sep: str = ",") -> Column:
    """The fields of one comma-separated line, as they were before quoting; empty ones are NULL.

    For lines that were cut out whole, such as damaged ones; quoted fields may
    hold separators, doubled quotes and line breaks.
    """
    field = f"{re.escape(sep)}(\"(?:[^\"]++|\"\")*+\"|[^{re.escape(sep)}]*+)"
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    plain = lambda f: F.when((F.length(f) >= 2) & f.startswith('"') & f.endswith('"'), inner(f)).otherwise(f)
    return F.transform(fields, lambda f: F.nullif(plain(f), F.lit("")))


def read_staging_folder(spark: SparkSession, folder: str, sep: str = ",", damaged: str | None = None) -> DataFrame:
    """The lines of all staging files of a folder, with the run date from each file's name.

    Columns bind by header name, file by file, so files may order them
    differently; files with one header are read in one scan.  Texts come back
    as they were: separators, quotes, backslashes, line breaks and outer spaces included.
    With ``damaged``, a column of that name holds the whole line where its number of
    fields is not the header's, and NULL elsewhere.
    """
    from layerkit.plans.songs import FEED_COLUMNS, staging_from_csv

    options = {"escape": '"', "multiLine": True, "sep": sep}
    by_header: dict[tuple, list[str]] = {}
    for path in staging_paths(spark, folder).values():
        by_header.setdefault(tuple(read_csv(spark, path, **options).columns), []).append(path)
    run_date = F.regexp_extract("_metadata.file_path", f".*/{STAGING_PREFIX}([^/]*?){re.escape(STAGING_SUFFIX)}(?:/[^/]*)?$", 1)
    extra = [damaged] if damaged else []
    found = []
    for header, paths in by_header.items():
        schema = StructType([StructField(c, StringType()) for c in [*header, *extra]])
        reader = spark.read.options(header=True, **options).schema(schema)
        if damaged:
            reader = reader.option("columnNameOfCorruptRecord", damaged)
        found.append(staging_from_csv(reader.csv(paths).withColumn("run_date", run_date), keep=["run_date", *extra]))
    if not found:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ["run_date", *extra, *FEED_COLUMNS]))
    return reduce(DataFrame.unionByName, found)
