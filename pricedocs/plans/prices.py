"""Price-history reports over the exported records and store tables, each of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedocs.operators import prices
from pricedocs.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_change_records")


def price_schedule(spark: SparkSession, base: str) -> DataFrame:
    return prices.price_schedule(_records(spark, base))


def price_margins(spark: SparkSession, base: str) -> DataFrame:
    return prices.price_margins(_records(spark, base))


def store_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return prices.store_price_changes(
        _records(spark, base), read_table(spark, base, "retail_store"),
        read_table(spark, base, "retail_store_section_price_area"))


def price_change_report(spark: SparkSession, base: str) -> DataFrame:
    return prices.price_change_report(_records(spark, base))
