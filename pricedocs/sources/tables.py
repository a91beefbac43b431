"""Reading the warehouse tables the jobs consume.

Tables are Parquet datasets named ``<base>/<name>.parquet``, or tables of a catalog
namespace when ``base`` is ``catalog:<namespace>``; Catalyst prunes columns and pushes the version-flag predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = "catalog:"

LOCATION_TABLES = (
    "retail_store",
    "retail_store_section_price_area",
    "facility_address",
    "facility",
    "facility_department_section",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    if base.startswith(CATALOG):
        return spark.table(f"{base.removeprefix(CATALOG)}.{name}")
    return spark.read.format(fmt).load(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in names}
