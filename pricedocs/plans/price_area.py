"""Price-area job and its reports, each a function of (spark, tables folder).

The job reads the five location tables, builds the nested documents and
publishes them as one complete snapshot; on failure it logs an error row and
re-raises, leaving the previous snapshot in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricedocs.operators import locations, nearby, price_area
from pricedocs.schemas import PRICE_AREA_DOCUMENT
from pricedocs.session import new_work_dir
from pricedocs.sinks.log import append_log
from pricedocs.sinks.tables import WRITE_OPTIONS, VersionedTable
from pricedocs.sources.tables import LOCATION_TABLES, read_table, read_tables

# Load time stamped on documents by the registered reports, so that reruns agree.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

JSON_EXPORT_OPTIONS = WRITE_OPTIONS["json"]


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base, LOCATION_TABLES)


def build_documents(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Documents from the tables under ``base``; those in ``tables`` take their place."""
    return price_area.documents_from_section_lists(
        locations.price_area_section_lists(_tables(spark, base) | (tables or {}), as_of))


def run_price_area_job(spark: SparkSession, base: str, collection_root: str, error_log: str,
                       as_of: dt.datetime | None = None, fmt: str = "parquet",
                       options: dict | None = None,
                       tables: dict[str, DataFrame] | None = None) -> str:
    """Publish a full price-area snapshot; returns the published version id.

    Any failure (unreadable table, write error) appends one ('E', message) row
    to ``error_log`` and is re-raised. Readers keep seeing the previous version.
    """
    try:
        documents = build_documents(spark, base, as_of, tables)
        collection = VersionedTable(spark, collection_root, fmt, PRICE_AREA_DOCUMENT, options)
        return collection.publish(documents)
    except Exception as exc:
        append_log(spark, error_log, "E", str(exc) or type(exc).__name__)
        raise


def sync_price_area_collection(spark: SparkSession, base: str, collection_root: str,
                               as_of: dt.datetime | None = None) -> DataFrame:
    """Bring the published snapshot up to date; returns the documents removed and added.

    Removals and additions become visible together, as the next snapshot, and documents
    that did not change keep their timestamps. The changes are read from the two snapshots.
    """
    collection = VersionedTable(spark, collection_root, schema=PRICE_AREA_DOCUMENT)
    before = collection.read()
    version = collection.publish(price_area.brought_up_to_date(before, build_documents(spark, base, as_of)))
    return price_area.document_changes(before, collection.read(version))


def read_collection(spark: SparkSession, collection_root: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    return VersionedTable(spark, collection_root, fmt, PRICE_AREA_DOCUMENT, options).read()


# -- registered reports --------------------------------------------------------

def price_area_extract(spark: SparkSession, base: str) -> DataFrame:
    return locations.price_area_extract(_tables(spark, base), DEFAULT_AS_OF)


def price_area_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents the job publishes, written as a snapshot and read back."""
    root = new_work_dir(spark, "price-area")
    run_price_area_job(spark, base, f"{root}/collection", f"{root}/error_log", DEFAULT_AS_OF)
    return read_collection(spark, f"{root}/collection")


def price_area_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Documents exported twice as JSON Lines (nulls kept), then read back."""
    root = new_work_dir(spark, "price-area-json")
    for _ in range(2):
        run_price_area_job(spark, base, f"{root}/export", f"{root}/error_log", DEFAULT_AS_OF,
                           fmt="json", options=JSON_EXPORT_OPTIONS)
    return read_collection(spark, f"{root}/export", fmt="json", options=JSON_EXPORT_OPTIONS)


def collect_sections(spark: SparkSession, base: str) -> DataFrame:
    return price_area.collect_sections(price_area_extract(spark, base))


def price_area_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return price_area.price_area_id_conflicts(build_documents(spark, base))


def repeated_section_documents(spark: SparkSession, base: str) -> DataFrame:
    return price_area.repeated_section_documents(build_documents(spark, base))


def store_price_area_join(spark: SparkSession, base: str) -> DataFrame:
    return locations.store_price_area_join(
        read_table(spark, base, "retail_store"),
        read_table(spark, base, "retail_store_section_price_area"))


def store_address_join(spark: SparkSession, base: str) -> DataFrame:
    return locations.store_address_join(
        read_table(spark, base, "retail_store"), read_table(spark, base, "facility_address"))


def store_facility_join(spark: SparkSession, base: str) -> DataFrame:
    return locations.store_facility_join(
        read_table(spark, base, "retail_store"), read_table(spark, base, "facility"))


def section_validation_join(spark: SparkSession, base: str) -> DataFrame:
    return locations.section_validation_join(
        read_table(spark, base, "retail_store_section_price_area"),
        read_table(spark, base, "facility_department_section"))


def live_store_versions(spark: SparkSession, base: str) -> DataFrame:
    return locations.live_stores(read_table(spark, base, "retail_store"))


def store_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return locations.store_version_conflicts(read_table(spark, base, "retail_store"))


def orphan_section_price_areas(spark: SparkSession, base: str) -> DataFrame:
    return locations.orphan_section_price_areas(
        read_table(spark, base, "retail_store_section_price_area"),
        read_table(spark, base, "retail_store"))


def nearest_other_price_area(spark: SparkSession, base: str) -> DataFrame:
    return nearby.nearest_other_price_area(
        read_table(spark, base, "retail_store"), read_table(spark, base, "retail_store_section_price_area"),
        read_table(spark, base, "facility_address"))


def division_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return locations.division_mismatches(
        read_table(spark, base, "retail_store"), read_table(spark, base, "facility"))
