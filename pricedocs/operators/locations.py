"""Live versions of the location tables and the joins between them.

Every join of the price-area extract is an inner equi-join on the facility id
(two also compare a second column), so each input is shuffled once on that key
and AQE may turn a side into a broadcast once it has measured it. Department sections are first reduced to a
count per (facility, section) with a map-side partial aggregate, so the widest
table crosses the network as one small row per distinct key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedocs.functions.columns import (
    concat_strict,
    default_decimal,
    default_string,
    is_live,
    load_timestamp,
)

FID = "facility_integration_id"
SYSTEM_USER = "Pricing System"


def live(df: DataFrame) -> DataFrame:
    """Rows whose current flag is true and delete flag false."""
    return df.where(is_live())


def live_stores(retail_store: DataFrame) -> DataFrame:
    """Live store versions that carry a regional operating group."""
    return live(retail_store).where(F.col("rog_id").isNotNull())


def store_price_area_join(retail_store: DataFrame, section_price_area: DataFrame) -> DataFrame:
    """Live stores with each live section price-area row of their facility."""
    stores = live_stores(retail_store).select(FID, "rog_id", "facility_nbr")
    areas = live(section_price_area).select(FID, "section_cd", "price_area_cd")
    return stores.join(areas, FID, "inner")


def store_address_join(retail_store: DataFrame, facility_address: DataFrame) -> DataFrame:
    """Live stores with each live address; stores without one drop out."""
    stores = live_stores(retail_store).select(FID, "rog_id")
    addresses = live(facility_address).select(
        FID, "address_line1_txt", "city_nm", "postal_zone_cd", "latitude_dgr", "longitude_dgr")
    return stores.join(addresses, FID, "inner")


def _live_facilities(facility: DataFrame) -> DataFrame:
    return live(facility).select(
        F.col("aci_facility_integration_id").alias(FID),
        F.col("division_id").alias("facility_division_id"),
        "facility_nm",
    )


def store_facility_join(retail_store: DataFrame, facility: DataFrame) -> DataFrame:
    """Live stores with live facility rows of the same id and division.

    NULL divisions never compare equal.
    """
    stores = live_stores(retail_store).select(FID, "division_id")
    return (stores.join(_live_facilities(facility), FID, "inner")
            .where(F.col("division_id") == F.col("facility_division_id"))
            .select(FID, "division_id", "facility_nm"))


def section_validation_join(section_price_area: DataFrame,
                            department_section: DataFrame) -> DataFrame:
    """Section price-area rows repeated once per live department row of the section."""
    areas = live(section_price_area).select(FID, "section_cd", "price_area_cd")
    departments = live(department_section).select(FID, "section_cd", "department_cd")
    return areas.join(departments, [FID, "section_cd"], "inner")


def department_section_counts(department_section: DataFrame) -> DataFrame:
    """Number of live department rows per (facility, section).

    Dealt by facility first, so that joins on the facility reuse the shuffle of the count.
    """
    return (live(department_section).select(FID, "section_cd").repartition(FID)
            .groupBy(FID, "section_cd")
            .agg(F.count(F.lit(1)).alias("department_rows")))


def price_area_extract(tables: dict[str, DataFrame],
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Flat rows of live stores, section price areas, addresses, facilities and sections.

    One row per combination of matching live rows, with the extract's column
    names and defaults ('' for missing text, 0 for missing coordinates).
    """
    # One output row per matching department row.
    joined = (_located_stores(tables).join(_section_areas(tables), FID, "inner")
              .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("department_rows").cast("int")))))
    return joined.select(*_extract_columns(as_of, default_string(F.col("section_cd")).alias("SECTION_CD")))


def price_area_section_lists(tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """The extract with the codes of each store's price area in one list, ``SECTION_CDS``.

    Sections are collected per facility and price area before they meet the store's names and
    addresses, so no text is repeated for every section.
    """
    codes = F.flatten(F.collect_list(F.array_repeat(F.col("section_cd"), F.col("department_rows").cast("int"))))
    lists = _section_areas(tables).groupBy(FID, "price_area_cd").agg(codes.alias("section_cds"))
    return (_located_stores(tables).join(lists, FID, "inner")
            .select(*_extract_columns(as_of, F.col("section_cds").alias("SECTION_CDS"))))


def _located_stores(tables: dict[str, DataFrame]) -> DataFrame:
    """Live stores with each live address and each live facility row of their division."""
    stores = live_stores(tables["retail_store"]).select(
        FID, "rog_id", "facility_nbr", "banner_nm", "division_id")
    addresses = live(tables["facility_address"]).select(
        FID, "address_line1_txt", "address_line2_txt", "city_nm", "state_cd", "country_cd",
        "postal_zone_cd", "latitude_dgr", "longitude_dgr")
    return (stores.join(addresses, FID, "inner")
            .join(_live_facilities(tables["facility"]), FID, "inner")
            .where(F.col("division_id") == F.col("facility_division_id")))


def _section_areas(tables: dict[str, DataFrame]) -> DataFrame:
    """Live section price areas with the number of live department rows of their section.

    Sessions that allow partial-key co-partitioning join by facility alone here.
    """
    areas = live(tables["retail_store_section_price_area"]).select(
        FID, "section_cd", "price_area_cd").repartition(FID)
    return areas.join(department_section_counts(tables["facility_department_section"]),
                      [FID, "section_cd"], "inner")


def _extract_columns(as_of: dt.datetime | None, sections: Column) -> list[Column]:
    loaded = load_timestamp(as_of)
    return [
        F.col("rog_id").alias("ROG_ID"),
        F.col("facility_nbr").alias("aciFacilityId"),
        concat_strict(F.col("rog_id"), F.col("price_area_cd")).alias("priceAreaId"),
        default_string(F.col("banner_nm")).alias("BANNER_NM"),
        F.lit("").alias("priceAreaName"),
        sections,
        default_string(F.col("facility_nm")).alias("FACILITY_NM"),
        default_string(F.col("price_area_cd")).alias("PRICE_AREA_CD"),
        default_string(F.col("division_id")).alias("DIVISION_ID"),
        default_string(F.col("address_line1_txt")).alias("ADDRESS_LINE1_TXT"),
        default_string(F.col("address_line2_txt")).alias("ADDRESS_LINE2_TXT"),
        default_string(F.col("city_nm")).alias("CITY_NM"),
        default_string(F.col("country_cd")).alias("COUNTRY_NM"),
        default_string(F.col("postal_zone_cd")).alias("POSTAL_ZONE_CD"),
        default_decimal(F.col("latitude_dgr")).alias("LATITUDE_DGR"),
        default_decimal(F.col("longitude_dgr")).alias("LONGITUDE_DGR"),
        default_string(F.col("state_cd")).alias("STATE_NM"),
        loaded.alias("CREATEDTIMESTAMP"),
        F.lit(SYSTEM_USER).alias("CREATEDBY"),
        loaded.alias("UPDATEDTIMESTAMP"),
        F.lit(SYSTEM_USER).alias("UPDATEDBY"),
    ]


def store_version_conflicts(retail_store: DataFrame) -> DataFrame:
    """Facilities with more than one live store row, with their distinct version count.

    Rows are first reduced to (facility, distinct version, copies) so that the
    final per-facility aggregate shuffles one row per distinct version.
    """
    columns = retail_store.columns
    versions = (live(retail_store)
                .groupBy(*columns)
                .agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy(FID)
            .agg(F.sum("copies").alias("live_rows"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("live_rows") > 1))


def orphan_section_price_areas(section_price_area: DataFrame,
                               retail_store: DataFrame) -> DataFrame:
    """Live section price-area rows whose facility has no live store with a group."""
    stores = live_stores(retail_store).select(FID)
    return (live(section_price_area)
            .join(stores, FID, "left_anti")
            .select(FID, "section_cd", "price_area_cd"))


def division_mismatches(retail_store: DataFrame, facility: DataFrame) -> DataFrame:
    """Live stores whose live facility rows exist but none carries the store's division."""
    stores = live_stores(retail_store).select(FID, F.col("division_id").alias("store_division_id")).distinct()
    facilities = (_live_facilities(facility)
                  .groupBy(FID)
                  .agg(F.sort_array(F.collect_set("facility_division_id")).alias("facility_divisions")))
    return (stores.join(facilities, FID, "inner")
            .where(F.col("store_division_id").isNull()
                   | ~F.array_contains(F.col("facility_divisions"), F.col("store_division_id")))
            .select(FID, "store_division_id", "facility_divisions"))
