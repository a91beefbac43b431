"""Price-area documents from a few location rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pricedocs.operators import audit, locations, price_area
from pricedocs.plans import audit as audit_plans
from pricedocs.plans import price_area as area_plans
from pricedocs.sources.tables import LOCATION_TABLES, read_table, read_tables

LIVE = {"dw_current_version_ind": True, "dw_logical_delete_ind": False}


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """Made-up rows: store 1 is complete, 2 has no address, 3 is in another division, 4 is not live."""
    stores = [(1, "0101", "WEST", "05"), (2, "0102", "WEST", "05"), (3, "0103", "WEST", "05"),
              (4, "0104", "WEST", "05")]
    rows = {
        "retail_store": [{"facility_integration_id": i, "facility_nbr": n, "rog_id": r, "division_id": d,
                          "banner_nm": None, **LIVE} for i, n, r, d in stores],
        "retail_store_section_price_area": [
            {"facility_integration_id": i, "section_cd": s, "price_area_cd": "07", **LIVE}
            for i in (1, 2, 3, 4) for s in ("301", "302")],
        "facility_address": [{"facility_integration_id": i, "city_nm": "Reno", **LIVE} for i in (1, 3, 4)],
        "facility": [{"aci_facility_integration_id": i, "division_id": "09" if i == 3 else "05", **LIVE}
                     for i in (1, 2, 3, 4)],
        # Section 301 sits in two departments, so it is listed twice; 302 has no live department.
        "facility_department_section": [
            {"facility_integration_id": i, "department_cd": d, "section_cd": s, **LIVE,
             "dw_logical_delete_ind": s == "302"} for i in (1, 2, 3, 4) for d, s in (("1", "301"), ("2", "301"), ("1", "302"))],
    }
    rows["retail_store"][3]["dw_current_version_ind"] = None
    made = {}
    for name in LOCATION_TABLES:
        schema = read_table(spark, small_dir, name).schema
        made[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows[name]], schema)
    return made


def test_documents(tables):
    extract = locations.price_area_extract(tables)
    assert [(r.aciFacilityId, r.SECTION_CD) for r in extract.collect()] == [("0101", "301")] * 2
    document, = price_area.price_area_documents(extract).collect()
    assert document["_id"].priceAreaId == "WEST-07"
    assert str(document).count("301") == 2 and "302" not in str(document)


def test_documents_from_section_lists_equal_those_from_the_flat_extract(spark, tables, data_dir):
    for source in (tables, *(read_tables(spark, f"{data_dir}/{folder}", LOCATION_TABLES) for folder in ("sf0.01", "odd"))):
        as_of = dt.datetime(2026, 1, 1)
        flat = price_area.price_area_documents(locations.price_area_extract(source, as_of))
        lists = price_area.documents_from_section_lists(locations.price_area_section_lists(source, as_of))
        assert flat.count() == lists.count() > 0
        assert flat.exceptAll(lists).count() == 0


def test_checks(tables):
    assert [r[0] for r in locations.division_mismatches(tables["retail_store"], tables["facility"]).collect()] == [3]
    assert locations.live_stores(tables["retail_store"]).count() == 3
    assert locations.store_address_join(tables["retail_store"], tables["facility_address"]).count() == 2
    orphans = locations.orphan_section_price_areas(tables["retail_store_section_price_area"], tables["retail_store"])
    assert {r.facility_integration_id for r in orphans.collect()} == {4}


def test_upsert_replaces_documents_of_the_same_id(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/price_change_records.parquet")
    documents = audit.audit_documents_one_per_key_from_text(records).limit(20).persist()
    old = documents.limit(5).selectExpr("* except (currentPrice)", "-1D AS currentPrice").select(documents.columns)
    written = audit.upsert_by_id(old, documents)
    assert written.count() == 20 and written.where("currentPrice = -1").count() == 0


def test_reconciled_ids_are_those_of_the_documents(spark, sf_dir):
    found = audit_plans.audit_price_area_reconciliation(spark, sf_dir).collect()
    held = {r[0] for r in area_plans.build_documents(spark, sf_dir).select("_id.priceAreaId").distinct().collect()}
    assert found and all(r.has_price_area_document == (r.priceAreaId in held) for r in found)
    assert sum(r.audit_documents for r in found) == audit_plans.audit_key_fanout(spark, sf_dir).agg({"records": "sum"}).first()[0]
