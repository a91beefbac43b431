"""Job error log: one row per failed run, appended before the failure is re-raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LOG_SCHEMA = StructType([
    StructField("level", StringType()),
    StructField("message", StringType()),
])


def append_log(spark: SparkSession, log_path: str, level: str, message: str) -> None:
    """Append one (level, message) row to the Parquet log at ``log_path``."""
    row = spark.createDataFrame([(level, message)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    from pricedocs.sinks.tables import hadoop_fs
    fs, path = hadoop_fs(spark, log_path)
    if not fs.exists(path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
