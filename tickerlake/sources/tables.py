"""Scans and sinks for Parquet tables.

Tables live under a root folder as ``<root>/<name>.parquet`` (a file or a folder
of part files).  Scans always use the declared schema, so column pruning and
filter pushdown reach the Parquet reader and nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema, columns in declared order."""
    schema = schema or schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet path with a declared schema; partition columns come back in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def append(df: DataFrame, path: str) -> None:
    """Append a whole batch in one write job; nothing is deduplicated."""
    df.write.mode("append").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace a table in full.  The path must not be one the DataFrame reads."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _day_layout(df: DataFrame, partition_col: str) -> DataFrame:
    # Range-partition on (day, symbol): every task covers a contiguous run of days,
    # so a large day is spread over several tasks and each task writes few files.
    return df.repartitionByRange(partition_col, "symbol")


def replace_partitioned(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace a day-partitioned table in full (first build or full refresh)."""
    (_day_layout(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Rewrite exactly the day partitions present in ``df``; all other days stay untouched."""
    (_day_layout(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def empty_partition(df: DataFrame, path: str, partition_col: str, value: object) -> None:
    """Replace one partition by no rows; ``df`` gives the table's other columns."""
    name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    replace(df.limit(0), f"{path.rstrip('/')}/{partition_col}={name}")
