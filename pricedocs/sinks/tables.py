"""Tables published as whole versions, so readers never see a partial write.

A version is written to ``<root>/data/<version>``; only after the write job has
committed is an empty marker file ``<root>/_versions/<version>`` created. Readers
take the greatest marked version. A run that stops while writing leaves no
marker, so its files are never read, and a rerun publishes a new complete
version. Nothing is deleted: earlier versions stay readable by their id.

All file-system calls go through the Hadoop FileSystem of the session, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options per format with which every field is written, and read back as it was.
WRITE_OPTIONS = {
    "json": {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_id() -> str:
    # Zero-padded clock first so that ids sort in publishing order.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A folder holding whole-table versions of one dataset."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 schema: StructType | None = None, options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.schema = schema
        self.options = dict(options or {})

    # -- layout -------------------------------------------------------------
    def data_path(self, version: str) -> str:
        return f"{self.root}/data/{version}"

    def _marker_dir(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> list[str]:
        fs, path = hadoop_fs(self.spark, self._marker_dir())
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path)
                      if status.isFile())

    def latest(self) -> str | None:
        found = self.versions()
        return found[-1] if found else None

    # -- reading --------------------------------------------------------------
    def read(self, version: str | None = None) -> DataFrame:
        """The latest published version (or ``version``); empty if none exists."""
        version = version or self.latest()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no published version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(self.data_path(version))

    # -- writing --------------------------------------------------------------
    def _mark(self, version: str) -> None:
        fs, _ = hadoop_fs(self.spark, self._marker_dir())
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{self._marker_dir()}/{version}")
        fs.create(marker, False).close()

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version and make it the one readers see."""
        version = new_version_id()
        (df.write.format(self.fmt).options(**self.options)
         .mode("errorifexists").save(self.data_path(version)))
        self._mark(version)
        return version

    def append(self, df: DataFrame) -> str:
        """Add rows to the latest version (publishing a first version if none exists)."""
        version = self.latest()
        if version is None:
            return self.publish(df)
        (df.write.format(self.fmt).options(**self.options)
         .mode("append").save(self.data_path(version)))
        return version

    def reset(self) -> str:
        """Publish an empty version: the table reads as empty from now on."""
        if self.schema is None:
            raise ValueError("an empty version needs the table schema")
        return self.publish(self.spark.createDataFrame([], self.schema))
